"""Replay the streaming jobs over the historical data in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from kerbtime.sinks.scratch import new_scratch_path
from kerbtime.sources.tables import Tables
from kerbtime.streaming.late_positions import LatePositions
from kerbtime.streaming.monitors import DelayWindows, FleetBoard, LiveMart
from kerbtime.streaming.spells import DelayAlerts, DutySessions

"""Bus punctuality analytics on Apache Spark, from raw GTFS feeds to on-time reports."""

__version__ = "0.1.0"

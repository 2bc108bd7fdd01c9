"""Definitions of the seven warehouse models, with their sources and data quality checks."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from kerbtime import policy
from kerbtime.operators.checks import (
    WARN,
    Check,
    accepted_range,
    not_null,
    unique,
    unique_combination,
)
from kerbtime.plans.warehouse import staging
from kerbtime.plans.warehouse.mart import daily_otp
from kerbtime.plans.warehouse.observations import VISIT_KEY, latest_trip_updates


@dataclass(frozen=True)
class Model:
    """A table derived from source tables, built once the upstream models in ``after`` pass."""

    name: str
    define: Callable[..., DataFrame]
    sources: Sequence[str]
    checks: Sequence[Check]
    after: Sequence["Model"] = ()

    def rows(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Build the model's DataFrame from the given source tables."""
        return self.define(*(tables[name] for name in self.sources))


STAGED_TRIP_UPDATES = Model(
    "stg_trip_updates",
    staging.stage_trip_updates,
    ["trip_updates", "route_id_mapping"],
    [
        *not_null("entity_id", "trip_id", "stop_id", "feed_at"),
        unique_combination("entity_id", "feed_at", severity=WARN),
        accepted_range("arrival_delay", policy.PLAUSIBLE_DELAY_MINUTES, WARN),
    ],
)
STAGED_POSITIONS = Model(
    "stg_vehicle_positions",
    staging.stage_vehicle_positions,
    ["vehicle_position", "route_id_mapping"],
    [
        *not_null("entity_id", "trip_id", "vehicle_id"),
        unique_combination("entity_id", "feed_at", severity=WARN),
        accepted_range("latitude", policy.SERVICE_LATITUDES, WARN),
        accepted_range("longitude", policy.SERVICE_LONGITUDES, WARN),
        accepted_range("speed", policy.PLAUSIBLE_SPEED_KMH, WARN),
    ],
)
STAGED_ROUTES = Model(
    "stg_routes",
    staging.stage_routes,
    ["routes"],
    [*not_null("route_id"), unique("route_id")],
)
STAGED_STOPS = Model(
    "stg_stops",
    staging.stage_stops,
    ["stops"],
    [*not_null("stop_id"), unique("stop_id")],
)
STAGED_STOP_TIMES = Model(
    "stg_stop_times",
    staging.stage_stop_times,
    ["stop_times"],
    not_null("trip_id", "stop_id"),
)
LATEST_TRIP_UPDATES = Model(
    "int_trip_updates",
    latest_trip_updates,
    ["trip_updates", "route_id_mapping"],
    [*not_null("trip_id", "arrival_delay", "dt"), unique_combination(*VISIT_KEY)],
    after=[STAGED_TRIP_UPDATES],
)
OTP_MART = Model(
    "mart_otp_summary",
    daily_otp,
    ["trip_updates", "stop_times", "route_id_mapping"],
    [*not_null("dt", "route_id"), unique_combination("dt", "route_id")],
    after=[LATEST_TRIP_UPDATES, STAGED_STOP_TIMES],
)

STAGING_MODELS = (
    STAGED_TRIP_UPDATES,
    STAGED_POSITIONS,
    STAGED_ROUTES,
    STAGED_STOPS,
    STAGED_STOP_TIMES,
)

# Models within a layer do not depend on each other.
MODEL_LAYERS = (STAGING_MODELS, (LATEST_TRIP_UPDATES,), (OTP_MART,))

SOURCE_NAMES = sorted(
    {name for layer in MODEL_LAYERS for model in layer for name in model.sources}
)

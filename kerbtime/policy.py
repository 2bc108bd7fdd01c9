"""The transit operator's service rules and validation thresholds for feed values."""

from typing import NamedTuple


class Bounds(NamedTuple):
    """An inclusive range."""

    low: float
    high: float


# An arrival is on time from one minute early to five minutes late.
ON_TIME_MINUTES = Bounds(-1, 5)

# Accepted ranges for feed measurements.
PLAUSIBLE_DELAY_MINUTES = Bounds(-60, 120)
SERVICE_LATITUDES = Bounds(40.9, 41.3)
SERVICE_LONGITUDES = Bounds(16.6, 17.1)
PLAUSIBLE_SPEED_KMH = Bounds(0, 120)

LOCAL_ZONE = "Europe/Rome"

# Night buses count toward the previous service day until this many seconds after local midnight.
SERVICE_DAY_LAG_SECONDS = 4 * 3600

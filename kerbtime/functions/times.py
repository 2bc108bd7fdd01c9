"""Conversions for epoch seconds, dates and timetable times, independent of session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    convert_timezone,
    date_add,
    date_from_unix_date,
    expr,
    floor,
    format_string,
    hour,
    least,
    lit,
    struct,
    substring,
    substring_index,
    timestamp_diff,
    unix_date,
    weekday,
    when,
)

from kerbtime.policy import LOCAL_ZONE, SERVICE_DAY_LAG_SECONDS

SECONDS_PER_DAY = 86_400
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_CLOCK_PATTERN = r"\A[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]\z"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def utc_timestamp(epoch: Column | str) -> Column:
    """Convert epoch seconds to a UTC wall-clock timestamp."""
    return expr(_EPOCH) + _to_column(epoch).cast("interval second")


def utc_date(epoch: Column | str) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(floor(_to_column(epoch) / SECONDS_PER_DAY).cast("int"))


def local_timestamp(epoch: Column | str) -> Column:
    """Convert epoch seconds to a wall-clock timestamp in the operator's time zone."""
    return convert_timezone(lit("UTC"), lit(LOCAL_ZONE), utc_timestamp(epoch))


def local_date(epoch: Column | str) -> Column:
    """Convert epoch seconds to a date in the operator's time zone."""
    return local_timestamp(epoch).cast("date")


def local_hour(epoch: Column | str) -> Column:
    """Convert epoch seconds to the hour of day (0-23) in the operator's time zone."""
    return hour(local_timestamp(epoch))


def service_date(epoch: Column | str) -> Column:
    """Convert epoch seconds to a service date. Early-morning times belong to the previous day."""
    return local_date(_to_column(epoch) - SERVICE_DAY_LAG_SECONDS)


def service_day_start_epoch(day: Column | str) -> Column:
    """Return the start of a service day in epoch seconds, defined as local noon minus 12 hours.

    Timetable times are offsets from this instant. It equals local midnight except on the two
    daylight saving transition days each year.
    """
    half_day_seconds = SECONDS_PER_DAY // 2
    local_noon = utc_timestamp(
        unix_date(day).cast("long") * SECONDS_PER_DAY + half_day_seconds
    )
    noon_in_utc = convert_timezone(lit(LOCAL_ZONE), lit("UTC"), local_noon)
    return timestamp_diff("SECOND", expr(_EPOCH), noon_in_utc) - half_day_seconds


def nearest_scheduled_time(
    date_col: str, scheduled_seconds_col: str, observed_epoch_col: str
) -> Column:
    """Resolve a timetable time to the service day that puts it closest to the observed time.

    The candidates are ``date_col`` and the days before and after it. Returns a struct with
    ``service_date`` and ``epoch`` fields. Ties resolve to the earlier day.
    """
    candidates = []
    for day_offset in (-1, 0, 1):
        service_day = date_add(date_col, day_offset)
        epoch = service_day_start_epoch(service_day) + col(scheduled_seconds_col)
        abs_diff = F.abs(epoch - col(observed_epoch_col))
        candidates.append(
            struct(
                abs_diff.alias("miss"),
                service_day.alias("service_date"),
                epoch.alias("epoch"),
            )
        )
    return least(*candidates)


def day_type(day: Column | str) -> Column:
    """Classify a date as 'weekday', 'saturday' or 'sunday'."""
    return lit(["weekday"] * 5 + ["saturday", "sunday"])[weekday(day)]


def month_label(day: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return substring_index(_to_column(day).cast("string"), "-", 2)


def clock_seconds(clock: Column | str) -> Column:
    """Parse H:MM:SS or HH:MM:SS into seconds, or null if malformed. Hours may exceed 24."""
    time_str = _to_column(clock)
    hours = substring_index(time_str, ":", 1).try_cast("long")
    minutes = substring(time_str, -5, 2).try_cast("long")
    seconds = substring(time_str, -2, 2).try_cast("long")
    return when(time_str.rlike(_CLOCK_PATTERN), hours * 3600 + minutes * 60 + seconds)


def format_timetable_time(seconds: Column) -> Column:
    """Format non-negative seconds as an HH:MM:SS timetable time."""
    parts = floor(seconds / 3600), floor(seconds / 60) % 60, seconds % 60
    return format_string("%02d:%02d:%02d", *parts)


def utc_day_start_epoch(day: date) -> int:
    """Return UTC midnight in epoch seconds. Filtering on it enables Parquet row group pruning."""
    return (day - date(1970, 1, 1)).days * SECONDS_PER_DAY

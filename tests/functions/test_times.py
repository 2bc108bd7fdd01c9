"""Tests for date and time conversions."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import lit

from kerbtime.functions import times
from kerbtime.session import settings
from tests.support.rows import october


def epoch(*parts: int) -> int:
    return int(datetime(*parts, tzinfo=UTC).timestamp())


def values(spark, *columns):
    return tuple(spark.range(1).select(*columns).first())


@pytest.mark.parametrize("zone", ["UTC", "Europe/Rome", "Pacific/Kiritimati"])
def test_conversions_are_independent_of_session_time_zone(spark, zone):
    late_evening = lit(epoch(2025, 10, 1, 23, 30))
    conversions = (
        times.utc_timestamp,
        times.utc_date,
        times.local_date,
        times.service_date,
    )
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        actual = values(spark, *(convert(late_evening) for convert in conversions))
    assert actual == (datetime(2025, 10, 1, 23, 30), october(1), october(2), october(1))


def test_zero_negative_and_null_epochs(spark):
    epochs = [lit(value).cast("long") for value in (0, -1, None)]
    assert values(spark, *map(times.utc_date, epochs)) == (
        date(1970, 1, 1),
        date(1969, 12, 31),
        None,
    )
    assert values(spark, *map(times.utc_timestamp, epochs[::2])) == (
        datetime(1970, 1, 1),
        None,
    )


def test_service_day_starts_at_noon_minus_twelve_hours_across_dst_change(spark):
    day_starts = values(
        spark,
        *(times.service_day_start_epoch(lit(october(day))) for day in (25, 26, 27)),
    )
    assert day_starts == (
        epoch(2025, 10, 24, 22),
        epoch(2025, 10, 25, 23),
        epoch(2025, 10, 26, 23),
    )


def test_time_past_midnight_belongs_to_previous_service_day(spark):
    night_bus = spark.range(1).select(
        lit(october(2)).alias("dt"),
        lit(26 * 3600 + 600).alias("due"),
        lit(epoch(2025, 10, 2, 0, 12)).alias("seen"),
    )
    (nearest,) = night_bus.select(
        times.nearest_scheduled_time("dt", "due", "seen")
    ).first()
    assert (nearest.service_date, nearest.epoch) == (
        october(1),
        epoch(2025, 10, 2, 0, 10),
    )


def test_clock_seconds(spark):
    valid = {"7:05:00": 25_500, "07:05:00": 25_500, "25:10:01": 90_601, "00:00:00": 0}
    malformed = [
        "",
        " 7:05:00",
        "7:05:00\n",
        "7:60:00",
        "7:05",
        "100:00:00",
        "-1:00:00",
        None,
    ]
    time_cols = [lit(text).cast("string") for text in [*valid, *malformed]]
    expected = (*valid.values(), *[None] * len(malformed))
    assert values(spark, *map(times.clock_seconds, time_cols)) == expected

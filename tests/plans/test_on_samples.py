"""Numerical and statistical checks on sample data for queries with no plain SQL equivalent."""

import numpy as np
import pandas as pd
import pytest

from kerbtime.plans.fleet.queries import gps_delay_check, gps_map_matching
from kerbtime.plans.punctuality.queries import route_otp_adjusted, sampled_otp_estimate
from tests.support.comparison import fetch_sql_records


@pytest.fixture(scope="module")
def data_dir(samples):
    return str(samples / "sf0.01")


@pytest.fixture(scope="module")
def counted(data_dir):
    return pd.DataFrame(fetch_sql_records("counted_observations", data_dir)).dropna(
        subset="route_id"
    )


def test_adjusted_otp_matches_ridge_regression_on_all_observations(
    spark, data_dir, counted
):
    local_time = pd.to_datetime(
        counted.feed_timestamp, unit="s", utc=True
    ).dt.tz_convert("Europe/Rome")
    hour = local_time.dt.strftime("%H")
    factors = {"route": counted.route_id, "day": counted.dt.astype(str), "hour": hour}
    design_matrix = pd.get_dummies(pd.DataFrame(factors), dtype=float)
    x = design_matrix.to_numpy()
    y = 100.0 * counted.on_time.to_numpy()
    effects = np.linalg.solve(x.T @ x + 10 * np.eye(x.shape[1]), x.T @ (y - y.mean()))
    expected = np.column_stack(
        [x.sum(axis=0), y @ x / x.sum(axis=0), y.mean() + effects]
    )
    rows = route_otp_adjusted(spark, data_dir).collect()
    actual = {f"{row.factor}_{row.level}": row[2:] for row in rows}
    assert actual.keys() == set(design_matrix.columns)
    assert np.array([actual[name] for name in design_matrix.columns]) == pytest.approx(
        expected
    )


def test_sampled_otp_is_within_sampling_error(spark, data_dir, counted):
    population_stats = counted.groupby("route_id").on_time.agg(["size", "mean"])
    estimates = (
        sampled_otp_estimate(spark, data_dir)
        .toPandas()
        .join(population_stats, "route_id")
    )
    assert set(population_stats.index[population_stats["size"] >= 200]) <= set(
        estimates.route_id
    )
    sample_size = estimates.sampled_observations
    expected_size = estimates["size"] / 10
    assert ((sample_size - expected_size).abs() <= 5 * expected_size**0.5 + 5).all()
    assert (
        (estimates.otp_estimate - 100 * estimates["mean"]).abs()
        <= 250 / sample_size**0.5
    ).all()


def test_gps_delays_agree_with_reported_delays(spark, data_dir):
    route_stats = gps_delay_check(spark, data_dir).toPandas()
    assert (
        1000 < route_stats.passings.sum() <= gps_map_matching(spark, data_dir).count()
    )
    assert route_stats.within_minute.sum() >= 0.9 * route_stats.passings.sum()

"""Test that the ML jobs recover known patterns in synthetic data, evaluated on held-out days."""

import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from kerbtime.operators.kmeans import kmeans
from kerbtime.operators.regression import EffectsModel
from kerbtime.plans.learning import delays, outlook, queries, stop_types
from kerbtime.plans.warehouse.mart import MART_SCHEMA
from kerbtime.session import create_literal_df
from tests.support.comparison import assert_same_rows, fetch_sql_records
from tests.support.rows import (
    DAY,
    MORNING_EPOCH,
    make_stop_time,
    forecast,
    october,
    table,
)

CUTOFF = october(16)
SHARE_COLUMNS = ["early_share", "on_time_share", "late_share"]


@pytest.fixture(scope="module")
def service(spark):
    """Return synthetic trip updates that include nulls, outliers and duplicates.

    Route R0 runs on time on average; each subsequent route accumulates more delay per stop.
    """
    rng = random.Random(6)
    rows = []
    for day in range(20):
        for trip in range(12 if day < 15 else 13):
            route = trip % 3 if trip < 12 else "new"
            delay = 0.0
            for stop_sequence in range(10):
                delay += rng.gauss(0.5 * (trip % 3), 0.5)
                row = forecast(
                    feed_timestamp=MORNING_EPOCH + day * DAY + stop_sequence * 120,
                    trip_id=f"T{trip}",
                    route_id=f"R{route}",
                    stop_sequence=stop_sequence,
                    stop_id=f"{route}-{stop_sequence}",
                    arrival_delay=rng.choices([round(delay), None, 900], [300, 3, 1])[
                        0
                    ],
                )
                rows.append(row)
    rows += [*rows[:50], forecast(trip_id=None), forecast(feed_timestamp=None)]
    return table(spark, "trip_updates", rows)


def timetable(spark):
    trips = [
        {"trip_id": f"T{n}", "route_id": f"R{n % 3}" if n < 12 else None}
        for n in range(13)
    ]
    stop_times = [
        make_stop_time(trip_id=f"T{n}", arrival_time="10:00:00") for n in range(10)
    ]
    return table(spark, "trips", trips + trips[:2]), table(
        spark, "stop_times", stop_times
    )


def mean_absolute_error(predictions_pdf: pd.DataFrame, column: str) -> float:
    return (predictions_pdf[column] - predictions_pdf.actual_delay).abs().mean()


def roc_auc(predictions_pdf: pd.DataFrame) -> float:
    scores = predictions_pdf.late_probability.to_numpy()
    is_late = predictions_pdf.is_late.to_numpy()
    positive_scores = scores[is_late]
    negative_scores = scores[~is_late]
    return (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2


def assert_well_clustered(stops_pdf: pd.DataFrame) -> None:
    points = stops_pdf[SHARE_COLUMNS].to_numpy()
    centroids = stops_pdf.groupby("cluster")[SHARE_COLUMNS].mean()
    sq_distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), stops_pdf.cluster]
    assert (
        list(centroids.index) == [0, 1, 2, 3]
        and centroids.late_share.is_monotonic_increasing
    )
    assert (assigned_sq_distances <= sq_distances.min(axis=1) + 1e-12).all()
    assert (
        assigned_sq_distances.sum() <= 0.3 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_delay_predictions_beat_baseline_without_target_leakage(service, tmp_path):
    predictions_pdf = delays.predict_delays(
        service, CUTOFF, f"{tmp_path}/model"
    ).toPandas()
    assert (predictions_pdf.dt >= CUTOFF).all() and np.isfinite(
        predictions_pdf.predicted_delay
    ).all()
    assert "T12" in set(predictions_pdf.trip_id)
    inliers_pdf = predictions_pdf[
        (predictions_pdf.known_delay < 900) & (predictions_pdf.actual_delay < 900)
    ]
    assert mean_absolute_error(
        inliers_pdf, "predicted_delay"
    ) < 0.6 * mean_absolute_error(inliers_pdf, "known_delay")

    is_holdout_target = (col("dt") >= CUTOFF) & (col("stop_sequence") >= 5)
    perturbed_delay = col("arrival_delay") + when(is_holdout_target, 20).otherwise(0)
    perturbed_df = service.withColumn("arrival_delay", perturbed_delay)
    rerun_pdf = delays.predict_delays(
        perturbed_df.repartition(5), CUTOFF, f"{tmp_path}/again"
    ).toPandas()
    columns = ["trip_id", "dt", "stop_sequence", "predicted_delay"]
    assert sorted(rerun_pdf[columns].values.tolist()) == sorted(
        predictions_pdf[columns].values.tolist()
    )


def test_late_finishes_are_predicted_from_pre_departure_features(
    spark, service, tmp_path
):
    def train_and_predict(updates_df, model_dir):
        examples_df = delays.finish_cases(updates_df, *timetable(spark))
        return delays.predict_late_finishes(
            examples_df, CUTOFF, f"{tmp_path}/{model_dir}"
        )

    predictions_df = train_and_predict(service, "model")
    predictions_pdf = predictions_df.toPandas()
    assert (
        len(predictions_pdf) == 5 * 13
        and predictions_pdf.late_probability.between(0, 1).all()
    )
    assert roc_auc(predictions_pdf) > 0.85

    masked_delay = when(col("dt") < CUTOFF, col("arrival_delay")).otherwise(0)
    rerun_df = train_and_predict(
        service.withColumn("arrival_delay", masked_delay), "again"
    )
    assert_same_rows(
        rerun_df.drop("is_late").collect(), predictions_df.drop("is_late").collect()
    )


@pytest.mark.parametrize("cutoff", [october(1), october(2)])
def test_models_handle_empty_or_constant_training_data(spark, tmp_path, cutoff):
    rows = [
        forecast(
            feed_timestamp=MORNING_EPOCH + day * DAY,
            trip_id="T0",
            stop_sequence=stop_sequence,
        )
        for day in range(2)
        for stop_sequence in range(6)
    ]
    updates_df = table(spark, "trip_updates", rows)
    delay_predictions_df = delays.predict_delays(
        updates_df, cutoff, f"{tmp_path}/delays"
    )
    assert {row.predicted_delay for row in delay_predictions_df.collect()} == {0}
    examples_df = delays.finish_cases(updates_df, *timetable(spark))
    late_predictions = delays.predict_late_finishes(
        examples_df, cutoff, f"{tmp_path}/finishes"
    ).collect()
    assert late_predictions and all(
        0 <= row.late_probability <= 0.5 for row in late_predictions
    )


def test_route_forecasts_capture_route_and_weekday_effects_and_cover_missing_days(
    spark,
):
    def get_true_otp_pct(route, day):
        return {"good": 85, "poor": 45}[route] + (10 if day.weekday() == 6 else 0)

    start_date = date(2025, 12, 1)
    end_date = date(2025, 12, 14)
    days = [october(1) + timedelta(offset) for offset in range(70)]
    rows = [
        (day, route, 100, get_true_otp_pct(route, day), 0.0)
        for day in days
        for route in ("good", "poor")
    ]
    daily_df = create_literal_df(
        spark, [*rows, (start_date, "new", 10, 5, 0.0)], MART_SCHEMA
    )
    forecasts = outlook.forecast_routes(daily_df, start_date, end_date).collect()
    assert len(forecasts) == 2 * 14
    for row in forecasts:
        expected_pct = get_true_otp_pct(row.route_id, row.dt)
        assert row.forecast_pct == pytest.approx(expected_pct, abs=2)
        expected_actuals = (
            (100, pytest.approx(expected_pct)) if row.dt in days else (0, None)
        )
        assert (row.total_observations, row.actual_pct) == expected_actuals


def test_stop_clusters_match_ground_truth(spark):
    rng = random.Random(9)
    cluster_weights = [(8, 2, 0), (0, 9, 1), (0, 5, 5), (0, 1, 9)]
    rows = [
        forecast(stop_id=f"{cluster}-{stop}", trip_id=f"T{trip}", arrival_delay=delay)
        for cluster, weights in enumerate(cluster_weights)
        for stop in range(8)
        for trip, delay in enumerate(
            rng.choices([-3, 0, 8], weights, k=80 if stop else 19)
        )
    ]
    updates_df = table(
        spark, "trip_updates", [*rows, *rows[:99], forecast(stop_id=None)]
    )
    stops_pdf = stop_types.cluster_stops_by_punctuality(updates_df).toPandas()
    assert_well_clustered(stops_pdf)
    assert len(stops_pdf) == 4 * 7
    assert stops_pdf.cluster.tolist() == [int(stop[0]) for stop in stops_pdf.stop_id]


@pytest.mark.parametrize("distinct_points", [0, 2, 4])
def test_kmeans_assigns_separate_clusters_to_at_most_k_close_points(
    spark, distinct_points
):
    rows = [(0.5 + i / 1000,) for i in range(distinct_points)] * 2
    result_df = kmeans(
        create_literal_df(spark, rows, "share double"), ["share"], 4
    ).distinct()
    assert [cluster for _, cluster in sorted(result_df.collect())] == list(
        range(distinct_points)
    )


def test_kmeans_reinitializes_empty_cluster(spark, monkeypatch):
    bad_initial_centroids = np.array([[0.1], [0.7], [5.0]])
    monkeypatch.setattr(
        "kerbtime.operators.kmeans._best_attempt", lambda *_: bad_initial_centroids
    )
    rows = [(share,) for share in (0.1, 0.11, 0.5, 0.51, 0.9, 0.91)]
    result_df = kmeans(create_literal_df(spark, rows, "share double"), ["share"], 3)
    assert [cluster for _, cluster in sorted(result_df.collect())] == [0, 0, 1, 1, 2, 2]


def test_outlier_residual_is_clipped_rather_than_dropped(spark, tmp_path):
    rows = [(i, "all", 0 if i else 900) for i in range(101)]
    training_df = create_literal_df(spark, rows, "number int, kind string, gain bigint")
    model = EffectsModel("gain", [["kind"]], max_pull=10)
    model.train(training_df, "kind", str(tmp_path))
    assert model.score(
        training_df, str(tmp_path), "guess"
    ).first().guess == pytest.approx(10 / 100)


def test_model_accuracy_on_sample_data(spark, samples):
    data_dir = str(samples / "sf0.1")
    delays_pdf = queries.arrival_delay_model(spark, data_dir).toPandas()
    assert mean_absolute_error(
        delays_pdf, "predicted_delay"
    ) <= 0.9 * mean_absolute_error(delays_pdf, "known_delay")
    assert roc_auc(queries.late_run_classifier(spark, data_dir).toPandas()) >= 0.65
    assert_well_clustered(queries.stop_punctuality_clusters(spark, data_dir).toPandas())

    mart_pdf = pd.DataFrame(fetch_sql_records("mart_otp_summary", data_dir)).dropna(
        subset="dt"
    )
    training_pdf = mart_pdf[mart_pdf.dt < queries.FIRST_HELD_OUT]
    baseline_pct = (
        100 * training_pdf.on_time_count.sum() / training_pdf.total_observations.sum()
    )
    forecast_pdf = queries.route_otp_forecast(spark, data_dir).toPandas().dropna()
    weighted_maes = [
        np.average(
            (prediction - forecast_pdf.actual_pct).abs(),
            weights=forecast_pdf.total_observations,
        )
        for prediction in (forecast_pdf.forecast_pct, baseline_pct)
    ]
    assert weighted_maes[0] <= 0.95 * weighted_maes[1]

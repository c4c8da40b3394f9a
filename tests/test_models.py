"""Tests for the models' row coverage, holdout performance and absence of target leakage."""

from collections import defaultdict
from datetime import timedelta
from math import copysign
from random import Random
from statistics import mean, median

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gridlake.plans.defaults import TRAINED_UNTIL
from gridlake.plans.models import forecasts, patterns
from gridlake.schemas import MEASURES, MIX_READING, SOURCES
from gridlake.sources.inputs import read_input
from tests.brute_force import current_flow_rows, current_mix_rows, output_by_source
from tests.rows import (
    DAY,
    at,
    flow_reading,
    frame,
    mix_reading,
    records,
    tuples,
    write_inputs,
)

ONE_DAY = timedelta(days=1)
OUTFLOW_MEASURES = ("hydro_storage_charge", "battery_storage_charge", "flows_exports")


def filter_hourly_rows(rows: list[dict]) -> list[dict]:
    return [row for row in rows if row["datetime"].timestamp() % 3600 == 0]


def pair_holdout_with_previous_day(series: dict[tuple, object]) -> dict[tuple, tuple]:
    """Pair holdout values with their one-day lag, skipping any without one. Keys end in a timestamp."""
    return {
        (*key, hour): (value, series[*key, hour - ONE_DAY])
        for (*key, hour), value in series.items()
        if hour >= TRAINED_UNTIL and (*key, hour - ONE_DAY) in series
    }


def checked_load_forecasts(spark, data_dir: str) -> list[tuple]:
    loads = {
        (row["zone"], row["datetime"]): sum(
            (row[name] or 0) * (-1 if name in OUTFLOW_MEASURES else 1)
            for name in MEASURES
        )
        for row in filter_hourly_rows(current_mix_rows(data_dir))
        if any(row[source] is not None for source in SOURCES)
    }
    predictions = tuples(forecasts.load_forecast_day_ahead(spark, data_dir))
    assert {row[:2]: row[2:4] for row in predictions} == pair_holdout_with_previous_day(
        loads
    )
    assert np.isfinite([row[4] for row in predictions]).all()
    return [row[2:] for row in predictions]


def checked_corrections(spark, data_dir: str) -> list[tuple]:
    readings = pq.read_table(f"{data_dir}/mix_readings.parquet").sort_by(
        "ingestion_timestamp"
    )
    estimates, metered_totals = {}, {}
    for row in readings.to_pylist():
        key, total = (row["zone"], row["datetime"]), sum(
            row[name] or 0 for name in SOURCES
        )
        if None not in key and row["datetime"] >= TRAINED_UNTIL:
            metered_totals[key] = None if row["isEstimated"] else total
            if row["isEstimated"]:
                estimates.setdefault(key, total)
    predictions = tuples(forecasts.estimate_correction(spark, data_dir))
    expected = {
        key: (estimate, metered_totals[key]) for key, estimate in estimates.items()
    }
    assert {row[:2]: row[2:4] for row in predictions} == expected
    assert np.isfinite([row[4] for row in predictions]).all()
    return [row[2:] for row in predictions if row[3] is not None]


def checked_directions(spark, data_dir: str) -> list[tuple]:
    net_exports = defaultdict(float)
    for row in filter_hourly_rows(current_flow_rows(data_dir)):
        sign = 1 if row["direction"] == "export" else -1
        net_exports[row["zone"], row["flow_zone"], row["datetime"]] += (
            sign * row["power_mw"]
        )
    predictions = tuples(forecasts.flow_direction_forecast(spark, data_dir))
    is_exporting = {key: net > 0 for key, net in net_exports.items()}
    assert {row[:3]: row[3:5] for row in predictions} == pair_holdout_with_previous_day(
        is_exporting
    )
    assert all(0 <= row[5] <= 1 for row in predictions)
    return [row[3:] for row in predictions]


@pytest.mark.parametrize(
    "check", [checked_load_forecasts, checked_corrections, checked_directions]
)
def test_predictions_cover_edge_case_rows(spark, odd_dir, check):
    assert check(spark, odd_dir)


def test_load_forecasts_outperform_previous_day_baseline(spark, sample_dir):
    rows = checked_load_forecasts(spark, sample_dir)
    baseline_error = median(abs(load - baseline) for load, baseline, _ in rows)
    assert (
        median(abs(load - forecast) for load, _, forecast in rows)
        <= 0.9 * baseline_error
    )


def test_corrections_outperform_original_estimates(spark, sample_dir):
    rows = checked_corrections(spark, sample_dir)
    estimate_error = median(abs(metered - estimate) for estimate, metered, _ in rows)
    corrected_error = median(abs(metered - corrected) for _, metered, corrected in rows)
    assert corrected_error <= 0.8 * estimate_error


def test_direction_forecasts_outperform_previous_day_baseline(spark, sample_dir):
    rows = checked_directions(spark, sample_dir)
    baseline_error = mean(label != baseline for label, baseline, _ in rows)
    assert (
        mean((label - probability) ** 2 for label, _, probability in rows)
        <= 0.85 * baseline_error
    )


@pytest.mark.parametrize(
    ("model", "table", "column", "prediction"),
    [
        (forecasts.forecast_load, "mix_readings", "wind", "forecast_mw"),
        (forecasts.correct_estimates, "mix_readings", "wind", "corrected_mw"),
        (forecasts.forecast_direction, "flow_readings", "power_mw", "probability"),
    ],
)
def test_predictions_have_no_target_leakage(
    spark, odd_dir, model, table, column, prediction
):
    cutoff = TRAINED_UNTIL - ONE_DAY / 2
    readings_df = read_input(spark, odd_dir, table).filter(
        F.col("datetime") < cutoff + ONE_DAY
    )
    is_target = F.col("datetime") >= cutoff
    if model is forecasts.correct_estimates:
        is_target &= ~F.col("isEstimated").eqNullSafe(True)
    perturbed_df = readings_df.withColumn(
        column, F.col(column) * F.when(is_target, -3).otherwise(1)
    )
    expected, actual = (
        tuples(model(df, cutoff), prediction) for df in (readings_df, perturbed_df)
    )
    assert expected
    assert np.array(actual) == pytest.approx(np.array(expected))


def load_and_validate_clusters(spark, data_dir: str) -> tuple[np.ndarray, np.ndarray]:
    daily_mix = defaultdict(float)
    for row in current_mix_rows(data_dir):
        daily_mix[row["zone"], row["datetime"].date()] += np.array(
            output_by_source(row)
        )
    daily_mix = {
        key: mwh / mwh.sum() for key, mwh in sorted(daily_mix.items()) if mwh.sum() > 0
    }
    actual = tuples(patterns.daily_mix_clusters(spark, data_dir))
    dominant_sources = [
        (*key, min(zip(-shares, SOURCES))[1]) for key, shares in daily_mix.items()
    ]
    assert [row[:3] for row in actual] == dominant_sources

    points = np.array(list(daily_mix.values()))
    clusters = np.array([row[3] for row in actual])
    centroids = {
        cluster: points[clusters == cluster].mean(axis=0) for cluster in set(clusters)
    }
    distances = np.linalg.norm(
        points - [centroids[cluster] for cluster in clusters], axis=1
    )
    min_distances = np.min(
        [np.linalg.norm(points - centroid, axis=1) for centroid in centroids.values()],
        axis=0,
    )
    assert centroids.keys() <= set(range(6))
    assert [row[4] for row in actual] == pytest.approx(distances)
    assert np.mean(distances <= min_distances + 1e-12) >= 0.95
    return points, distances


def test_clustering_handles_edge_case_data(spark, odd_dir):
    load_and_validate_clusters(spark, odd_dir)


def test_clusters_explain_most_of_the_variance(spark, sample_dir):
    points, distances = load_and_validate_clusters(spark, sample_dir)
    assert np.sum(distances**2) <= 0.5 * np.sum((points - points.mean(axis=0)) ** 2)


def test_clustering_handles_fewer_distinct_points_than_clusters(spark):
    readings = [mix_reading("FR", 24 * day, 99, wind=1.0 + day) for day in range(3)]
    clustered_df = patterns.cluster_days(frame(spark, MIX_READING, readings))
    actual = tuples(clustered_df, "cluster", "distance")
    assert actual == [(actual[0][0], 0.0)] * 3


def test_injected_anomalies_rank_first(spark, tmp_path):
    rng, mix, flows = Random(5), [], []
    for day in range(40):
        # Gas and wind are normally anticorrelated. On day 7 both are high, but neither is extreme.
        wind = 90.0 if day == 7 else rng.uniform(0, 100)
        gas = 90.0 if day == 7 else 100 - wind + rng.uniform(-1, 1)
        import_mw = 500.0 if day == 12 else rng.uniform(40, 60)
        for hour in range(24 * day, 24 * day + (3 if day == 20 else 24)):
            mix.append(mix_reading("WINDY", hour, 999, wind=wind, gas=gas))
            mix.append(mix_reading("TRADER", hour, 999, hydro=wind))
            mix.append(mix_reading("FLAT", hour, 999, nuclear=0.1))
            flows.append(flow_reading("TRADER", hour, 999, "import", "FLAT", import_mw))
    mix += [
        mix[0],
        mix_reading(None, 0, 999, wind=1e9),
        mix_reading("FLAT", None, 999, wind=1e9),
    ]
    data_dir = write_inputs(tmp_path, mix_readings=mix, flow_readings=flows)

    scored_days = records(patterns.unusual_day_detection(spark, data_dir))
    top_by_zone = {row["zone"]: row for row in scored_days if row["zone_rank"] == 1}
    assert len(scored_days) == 3 * 40
    assert top_by_zone["WINDY"]["date"] == DAY + 7 * ONE_DAY
    assert top_by_zone["TRADER"]["date"] == DAY + 12 * ONE_DAY
    assert (
        top_by_zone["TRADER"]["leading_feature"],
        top_by_zone["TRADER"]["leading_mw"],
    ) == ("imports", 500)
    assert top_by_zone["FLAT"]["score"] == pytest.approx(0)


def test_partial_day_is_scored_against_matching_hours(spark, tmp_path):
    rng, mix = Random(6), []
    # Two partial days are normal for their hours. The third has solar generation at night.
    partial_days = {5: range(3), 6: range(11, 14), 7: range(3)}
    for day in range(40):
        for hour in partial_days.get(day, range(24)):
            solar = rng.uniform(280, 320) if 9 <= hour < 16 or day == 7 else 0.0
            gas = 95.0 if day in partial_days else rng.gauss(90, 9)
            mix.append(mix_reading("FR", 24 * day + hour, 999, solar=solar, gas=gas))
    scored_df = patterns.unusual_day_detection(
        spark, write_inputs(tmp_path, mix_readings=mix)
    )

    night, noon, anomaly = records(scored_df.filter("hours = 3").orderBy("date"))
    assert (anomaly["zone_rank"], anomaly["leading_feature"]) == (1, "solar")
    assert anomaly["usual_mw"] < 10
    assert min(night["zone_rank"], noon["zone_rank"]) > 10


def test_every_day_with_a_reading_is_ranked(spark, data_dir):
    zone_days = {
        (row["zone"], row["datetime"].date()) for row in current_mix_rows(data_dir)
    }
    assert tuples(
        patterns.unusual_day_detection(spark, data_dir), "zone", "date"
    ) == sorted(zone_days)


def test_direction_model_learns_from_low_variance_feature(spark):
    # Only the previous day's flow magnitude predicts the direction, and it varies by a few percent.
    magnitudes = [100 + Random(seed).uniform(-3, 3) for seed in range(400)]
    rows = [
        ("FR", "DE", at(n), n % 24, copysign(100, mw - 100), mw)
        for n, mw in enumerate(magnitudes)
    ]
    base_schema = (
        "zone string, flow_zone string, datetime timestamp, hour int, net double"
    )
    training_df = frame(spark, f"{base_schema}, net_before double", rows)
    assert forecasts.DirectionModel.fit(training_df).weights["size_before"] > 10

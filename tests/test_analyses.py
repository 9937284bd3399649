"""Test connected components, approximate aggregates and models against brute-force results or held-out data."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import pairwise, product
from random import Random
from zoneinfo import ZoneInfo

import numpy as np
import pytest

from sensemill import open_study
from sensemill.models import dropout, mood, profiles
from sensemill.operators import behavior, estimates
from sensemill.operators.components import connected_components
from sensemill.plans import analyses
from tests.builders import read_dump, write_dump
from tests.support import assert_same_rows, collect_sorted_rows

ZURICH = ZoneInfo("Europe/Zurich")


def assert_quantiles(approx_quantiles: list[float], values: list[float]) -> None:
    values = sorted(values)
    assert approx_quantiles == sorted(approx_quantiles)
    for probability, estimate in zip((0.5, 0.9, 0.99), approx_quantiles, strict=True):
        lower_rank = bisect_left(values, estimate)
        upper_rank = bisect_right(values, estimate)
        assert lower_rank < upper_rank
        assert (
            lower_rank <= (probability + 0.01) * len(values) + 1
            and upper_rank >= (probability - 0.01) * len(values) - 1
        )


@pytest.mark.parametrize("chunk_edges", [1, 1000])
def test_connected_components_of_chain_star_and_cycle(spark, chunk_edges):
    nodes = Random(1).sample(
        [f"{letter}{n}" for letter in "aZü🙂\uffff" for n in range(30)], 150
    )
    chain = nodes[:100]
    star = nodes[100:146]
    cycle = nodes[146:]
    edges = [
        *pairwise(chain),
        *((star[0], node) for node in star),
        *pairwise(cycle + cycle),
    ]
    result_df = connected_components(
        spark.createDataFrame(edges, "a string, b string").repartition(3), chunk_edges
    )
    expected = [
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
        if node != min(component)
    ]
    assert_same_rows(collect_sorted_rows(result_df), expected)


def test_splitting_skewed_accounts_by_hour_preserves_result(spark, odd_dump):
    records = open_study(spark, str(odd_dump)).records()
    unsplit_df, split_df = (
        behavior.daily_behavior_features(records, busy_rows=threshold)
        for threshold in (10**6, 20)
    )
    assert_same_rows(collect_sorted_rows(split_df), collect_sorted_rows(unsplit_df))


@pytest.mark.parametrize("busy_rows", [50, 10**6])
def test_sampling_gap_estimates_are_within_tolerance(spark, odd_dump, busy_rows):
    timestamps = defaultdict(set)
    gaps = defaultdict(list)
    for row in read_dump(odd_dump, "sensor_records"):
        timestamps[row["sensor"], row["user_id"]] |= {row["ts"]} - {None}
    for (sensor, _), user_timestamps in timestamps.items():
        gaps[sensor] += [
            (later - earlier).total_seconds()
            for earlier, later in pairwise(sorted(user_timestamps))
        ]
    result = collect_sorted_rows(
        estimates.estimate_sampling_gaps(
            open_study(spark, str(odd_dump)).records(), busy_rows
        )
    )
    assert [row[:3] for row in result] == [
        (sensor, len(values), max(values)) for sensor, values in sorted(gaps.items())
    ]
    for sensor, _, _, *quantiles in result:
        assert_quantiles(quantiles, gaps[sensor])


def test_upload_delay_estimates_are_within_tolerance(spark, sample_dumps):
    dump_dir = sample_dumps / "sf0.01"
    delays = defaultdict(list)
    for platform in ("ios", "android"):
        for event in read_dump(dump_dir, f"{platform}_events"):
            if 1 <= (event["event_time"] or 0) < 2**31:
                month = f"{event['arrived_at'].astimezone(ZURICH):%Y-%m}"
                delays[platform, month].append(
                    round(event["arrived_at"].timestamp() - event["event_time"], 6)
                )
    result = collect_sorted_rows(analyses.approx_upload_delay(spark, str(dump_dir)))
    expected_counts = [
        (*key, len(values), sum(delay > 604_800 for delay in values))
        for key, values in sorted(delays.items())
    ]
    assert [row[:4] for row in result] == expected_counts
    for platform, month, _, _, *quantiles in result:
        assert_quantiles(quantiles, delays[platform, month])


def test_nearby_device_estimates_are_within_tolerance(spark, sample_dumps, odd_dump):
    for dump_dir in (sample_dumps / "sf0.01", odd_dump):
        addresses = defaultdict(list)
        for row in read_dump(dump_dir, "sensor_records"):
            if (
                row["sensor"] == "BLUETOOTH"
                and row["ts"]
                and row["bt_address"] is not None
            ):
                for key in product(
                    [row["user_id"], "*"],
                    [f"{row['ts'].astimezone(ZURICH):%Y-%m}", "*"],
                ):
                    addresses[key].append(row["bt_address"])
        result = collect_sorted_rows(
            analyses.approx_nearby_devices(spark, str(dump_dir))
        )
        assert [row[:3] for row in result] == [
            (*key, len(values)) for key, values in sorted(addresses.items())
        ]
        assert [row[3] for row in result] == [
            pytest.approx(len(set(values)), rel=0.05)
            for _, values in sorted(addresses.items())
        ]


@pytest.fixture(scope="module")
def study(spark, sample_dumps):
    return open_study(spark, str(sample_dumps / "sf0.1"))


def test_dropout_model_ranks_held_out_accounts_without_label_leakage(study):
    features = dropout.build_dropout_features(
        study.dated_records(), study.surveys(), study.overview()
    )
    model = dropout.fit_dropout_model(features)
    held_out = collect_sorted_rows(
        model.predictions.filter("held_out"), "dropped", "risk"
    )
    dropped_risks, retained_risks = (
        [risk for dropped, risk in held_out if dropped == label]
        for label in (True, False)
    )
    auc = np.mean(
        [(a > b) + (a == b) / 2 for a in dropped_risks for b in retained_risks]
    )
    assert auc >= 0.75 and model.quality["auc"] == pytest.approx(auc)
    flipped_labels_df = features.withColumn(
        "dropped", features.dropped != features.held_out
    )
    columns = ("user_id", "part_code", "risk")
    assert collect_sorted_rows(
        dropout.fit_dropout_model(flipped_labels_df).predictions, *columns
    ) == collect_sorted_rows(model.predictions, *columns)


def test_dropout_features_use_only_first_two_weeks(spark, odd_dump):
    study = open_study(spark, str(odd_dump))
    overview = study.enrolments().selectExpr(
        "*", "DATE '2024-10-24' AS start_date", "DATE '2024-11-20' AS end_date"
    )
    records = study.dated_records()
    surveys = study.surveys()
    two_week_features = dropout.build_dropout_features(
        records.filter("day < '2024-11-07'"),
        surveys.filter("datestamp < '2024-11-07'"),
        overview,
    )
    full_features = dropout.build_dropout_features(records, surveys, overview)
    assert collect_sorted_rows(
        two_week_features.drop("dropped")
    ) == collect_sorted_rows(full_features.drop("dropped"))
    assert set(collect_sorted_rows(full_features.filter("dropped"), "user_id")) == {
        ("silent",),
        ("lone",),
    }
    assert two_week_features.filter("NOT dropped").isEmpty()


def test_mood_model_beats_mean_baseline_without_label_leakage(study):
    features = mood.build_mood_features(
        study.records(), study.surveys(), study.enrolments()
    )
    model = mood.fit_mood_model(features)
    held_out, actual, predicted = np.array(
        collect_sorted_rows(model.predictions, "held_out", "mood", "predicted")
    ).T
    test_mask = held_out == 1
    rmse, baseline_rmse = (
        np.sqrt(np.mean((actual - prediction)[test_mask] ** 2))
        for prediction in (predicted, actual[~test_mask].mean())
    )
    assert rmse <= 0.95 * baseline_rmse
    assert model.quality == pytest.approx(
        {"n_held_out": test_mask.sum(), "rmse": rmse, "baseline_rmse": baseline_rmse}
    )
    shifted_labels_df = features.withColumn(
        "mood", features.mood + features.held_out.cast("int")
    )
    columns = ("participantcode", "day", "predicted")
    assert collect_sorted_rows(
        mood.fit_mood_model(shifted_labels_df).predictions, *columns
    ) == collect_sorted_rows(model.predictions, *columns)


def test_profile_clusters_are_compact_ordered_and_deterministic(study):
    patterns = profiles.build_coverage_patterns(study.dated_records(), study.overview())
    result = collect_sorted_rows(profiles.cluster_patterns(patterns))
    vectors = np.array([list(map(int, row[2])) for row in result])
    cluster_ids = np.array([row[3] for row in result])
    distances = np.array([row[4] for row in result])
    centroids = np.array(
        [
            vectors[cluster_ids == cluster_id].mean(axis=0)
            for cluster_id in range(1, cluster_ids.max() + 1)
        ]
    )
    squared_distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assert len(centroids) == 4 and list(centroids.sum(axis=1)) == sorted(
        centroids.sum(axis=1), reverse=True
    )
    assert distances == pytest.approx(
        squared_distances[np.arange(len(result)), cluster_ids - 1]
    )
    assert distances == pytest.approx(squared_distances.min(axis=1))
    assert distances.sum() <= 0.6 * ((vectors - vectors.mean(axis=0)) ** 2).sum()
    assert (
        collect_sorted_rows(profiles.cluster_patterns(patterns.repartition(5)))
        == result
    )


def test_fewer_patterns_than_clusters(spark):
    df = spark.createDataFrame(
        [("a", "110"), ("b", "110"), ("c", "000")], "user_id string, pattern string"
    )
    clustered = collect_sorted_rows(profiles.cluster_patterns(df))
    assert clustered == [
        ("a", "110", 1, 0.0),
        ("b", "110", 1, 0.0),
        ("c", "000", 2, 0.0),
    ]


@pytest.mark.parametrize("labels", [(True, True), (True, False)])
def test_models_handle_degenerate_training_data(spark, labels):
    rows = [
        ("a", "x", False, labels[0], 0),
        ("b", "x", False, labels[1], 0),
        ("c", "x", True, False, 5),
    ]
    features = spark.createDataFrame(
        rows,
        "user_id string, part_code string, held_out boolean, dropped boolean, f int",
    )
    assert all(
        0 < risk < 1
        for (risk,) in collect_sorted_rows(
            dropout.fit_dropout_model(features).predictions, "risk"
        )
    )
    mood_features = features.selectExpr(
        "user_id AS participantcode",
        "1 AS day",
        "held_out",
        "double(dropped) AS mood",
        "f",
    )
    assert set(
        collect_sorted_rows(mood.fit_mood_model(mood_features).predictions, "predicted")
    ) == {(sum(labels) / 2,)}


def test_empty_study_returns_no_estimates_or_predictions(spark, tmp_path):
    dump_dir = str(write_dump(tmp_path))
    approx_jobs = (
        analyses.approx_nearby_devices,
        analyses.approx_sampling_gaps,
        analyses.approx_upload_delay,
    )
    model_jobs = (
        analyses.dropout_risk_model,
        analyses.mood_from_sensing,
        analyses.coverage_profiles,
    )
    assert all(job(spark, dump_dir).isEmpty() for job in (*approx_jobs, *model_jobs))

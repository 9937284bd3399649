"""Clustering of accounts by daily sensor coverage pattern, such as steady, intermittent or early dropout."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from sensemill.config import DEFAULT_CONFIG, StudyConfig
from sensemill.functions.expressions import map_lookup, to_named_columns
from sensemill.operators.coverage import sensed_days
from sensemill.operators.identity import build_study_calendar
from sensemill.session import materialize, run_concurrently

_PATTERNS_PER_TASK = 200_000


def build_coverage_patterns(
    dated_records: DataFrame, overview: DataFrame, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build a ``pattern`` bit string per participant enrolment: 1 for each study day with core data, 0 otherwise."""
    daily_flags_expr = (
        "collect_list(struct(day_index, if(n_rows > 0, '1', '0') AS mark))"
    )
    return (
        build_study_calendar(overview.filter("is_participant"))
        .join(sensed_days(dated_records, config), ["user_id", "day"], "left")
        .groupBy("user_id", "part_code")
        .agg(
            *to_named_columns(
                pattern=f"array_join(sort_array({daily_flags_expr}).mark, '')"
            )
        )
    )


def cluster_patterns(
    enrolments: DataFrame, n_clusters: int = 4, n_init: int = 4
) -> DataFrame:
    """Add each row's ``profile`` cluster, numbered by descending coverage, and its squared ``distance`` to the centroid.

    K-means runs on the distinct patterns weighted by frequency, so the many fully covered accounts collapse into one
    point. It is run with ``n_init`` different seeds, and the model with the lowest training cost is kept.
    """
    enrolments = materialize(enrolments)
    pattern_counts = enrolments.groupBy("pattern").agg(
        *to_named_columns(weight="count(*)")
    )
    n_patterns, n_days = pattern_counts.selectExpr(
        "count(*)", "max(length(pattern))"
    ).first()
    if n_patterns < 2:
        return enrolments.selectExpr("*", "1 AS profile", "0D AS distance")
    # Initial centroids are sampled per partition, so reproducible results need deterministic partitioning and row order.
    patterns = materialize(
        pattern_counts.repartition(1 + n_patterns // _PATTERNS_PER_TASK, "pattern")
        .sortWithinPartitions("pattern")
        .selectExpr("*", "cast(split(pattern, '') AS array<double>) AS marks")
        .withColumn("features", array_to_vector("marks"))
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(
            k=min(n_clusters, n_patterns),
            seed=seed,
            weightCol="weight",
            tol=0.0,
            maxIter=100,
        ).fit(patterns)

    models = run_concurrently(patterns.sparkSession, fit_kmeans, range(n_init))
    assignments = min(
        models, key=lambda model: round(model.summary.trainingCost, 6)
    ).transform(patterns)
    centroid_sql = ", ".join(
        f"sum(marks[{day}] * weight) / sum(weight)" for day in range(n_days)
    )
    centroids = dict(
        assignments.groupBy("prediction")
        .agg(*to_named_columns(mean=f"array({centroid_sql})"))
        .collect()
    )
    ranked_clusters = sorted(
        centroids,
        key=lambda cluster: (sum(centroids[cluster]), centroids[cluster]),
        reverse=True,
    )
    squared_diffs = f"zip_with(marks, {map_lookup('prediction', centroids)}, (mark, mean) -> pow(mark - mean, 2))"
    profile_cols = to_named_columns(
        profile=map_lookup(
            "prediction",
            {cluster: rank for rank, cluster in enumerate(ranked_clusters, start=1)},
        ),
        distance=f"aggregate({squared_diffs}, 0D, (total, square) -> total + square)",
    )
    profiles = assignments.select("pattern", *profile_cols)
    return enrolments.join(profiles, "pattern").select(
        *enrolments.columns, "profile", "distance"
    )

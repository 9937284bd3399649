"""Aggregates for the cohort charts, computed from the participant report.

Bins and outlier fences are computed on integer-scaled values, so floating-point error cannot push a value across a
boundary. Empty bins are zero-filled by a union with the full set of bins, which avoids a join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sensemill.config import DEFAULT_CONFIG, StudyConfig
from sensemill.functions.expressions import columns, literal, to_named_columns
from sensemill.operators.combine import union_by_name
from sensemill.session import materialize

SENSED_DAY_BINS = 5
MISSED_PCT_BINS = (10, 4)


def compute_study_day_coverage(
    missing_counts: DataFrame, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the dropout curve: the number of participants with data and enrolments without data per study day.

    ``missing_counts`` has one row per participant and ``day_index``, where ``n_missing`` counts enrolments without data.
    """
    counts = missing_counts.selectExpr(
        "day_index", "int(n_missing = 0) AS n_present", "n_missing"
    )
    return _sum_per_bin(counts, _day_index_expr(config))


def unpivot_coverage(coverage: DataFrame) -> DataFrame:
    """Unpivot the dropout curve to one row per study day and ``category`` for stacked bar charts."""
    return coverage.unpivot(
        "day_index",
        to_named_columns(present="n_present", missing="n_missing"),
        "category",
        "n",
    )


def build_sensed_days_histogram(
    report: DataFrame, n_bins: int = SENSED_DAY_BINS
) -> DataFrame:
    """Count participants in equal-width bins spanning the range of sensed days. An empty cohort yields no bins."""
    values = materialize(report.selectExpr(f"{_to_hundredths('tot_days_ps')} AS value"))
    min_value, max_value = values.selectExpr("min(value)", "max(value)").first()
    margin = 50 if min_value == max_value else 0
    histogram = _build_histograms(
        values, [n_bins], (min_value or 0) - margin, (max_value or 0) + margin
    ).drop("n_bins")
    return histogram.limit(0) if min_value is None else histogram


def build_missed_pct_histogram(
    report: DataFrame, bin_counts: Sequence[int] = MISSED_PCT_BINS
) -> DataFrame:
    """Build a histogram of participants by percentage of missed surveys (0 to 100) for each bin count."""
    return _build_histograms(
        report.selectExpr(f"{_to_hundredths('ema_missed_pct')} AS value"),
        bin_counts,
        0,
        100 * 100,
    )


def compute_box_plot_stats(report: DataFrame) -> DataFrame:
    """Compute exact quartiles, whiskers at the most extreme values within 1.5 IQR of the box, and outlier counts."""
    metrics = to_named_columns(
        **{name: _to_hundredths(name) for name in ("tot_days_ps", "ema_missed_pct")}
    )
    values = materialize(report.unpivot([], metrics, "metric", "value"))
    # An exact percentile keeps one counter per distinct value, which is cheap because both metrics have low cardinality.
    quartiles = values.groupBy("metric").agg(
        *to_named_columns(q="percentile(value, array(0.25, 0.5, 0.75))")
    )
    agg_exprs = to_named_columns(
        n="count(*)",
        q1="min(q[0]) / 100",
        median="min(q[1]) / 100",
        q3="min(q[2]) / 100",
        whisker_low="min(value) FILTER (WHERE inside) / 100",
        whisker_high="max(value) FILTER (WHERE inside) / 100",
        n_outliers="count_if(NOT inside)",
    )
    return (
        values.join(quartiles, "metric")
        .withColumns(
            columns(
                inside="value BETWEEN q[0] - 1.5 * (q[2] - q[0]) AND q[2] + 1.5 * (q[2] - q[0])"
            )
        )
        .groupBy("metric")
        .agg(*agg_exprs)
    )


def build_yield_charts(
    summary: DataFrame, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return ``chart, bar, n`` rows for every cohort chart, computing the report's counts only once."""
    cohort = materialize(
        summary.select("tot_days_ps", "ema_missed_pct", "misses_per_day")
    )
    per_day = cohort.selectExpr("posexplode(misses_per_day) AS (position, n_missing)")
    missing_counts = per_day.selectExpr("position + 1 AS day_index", "n_missing")
    dropout_curve = unpivot_coverage(compute_study_day_coverage(missing_counts, config))
    all_bins_expr = f"explode(sequence(1, {SENSED_DAY_BINS})) AS bin"
    sensed_days = _sum_per_bin(
        build_sensed_days_histogram(cohort).select("bin", "n"), all_bins_expr
    )
    return union_by_name(
        [
            dropout_curve.selectExpr(
                "concat('days_', category) AS chart", "day_index AS bar", "n"
            ),
            sensed_days.selectExpr("'sensed_days' AS chart", "bin AS bar", "n"),
            build_missed_pct_histogram(cohort).selectExpr(
                "concat('missed_pct_', n_bins) AS chart", "bin AS bar", "n"
            ),
        ]
    )


def _day_index_expr(config: StudyConfig) -> str:
    return f"explode(sequence(1, {config.study_days})) AS day_index"


def _to_hundredths(col_name: str) -> str:
    return f"bigint(round(coalesce({col_name}, 0) * 100))"


def _build_histograms(
    values: DataFrame, bin_counts: Sequence[int], low: int, high: int
) -> DataFrame:
    """Count values, given in hundredths, in equal-width bins. Bins include their lower edge; the last includes both."""

    def build_edge_expr(edge_index: str) -> str:
        return f"({low}L * n_bins + {high - low}L * ({edge_index})) / (100 * n_bins)"

    binned = (
        values.filter(f"value BETWEEN {low} AND {high}")
        .selectExpr("value", f"explode({literal(list(bin_counts))}) AS n_bins")
        .selectExpr(
            "n_bins",
            f"int(least((value - {low}) * n_bins DIV {high - low} + 1, n_bins)) AS bin",
            "1 AS n",
        )
    )
    all_bins_expr = f"transform({literal(list(bin_counts))}, k -> transform(sequence(1, k), number -> struct(k, number)))"
    return _sum_per_bin(
        binned, f"inline(flatten({all_bins_expr})) AS (n_bins, bin)"
    ).selectExpr(
        "n_bins",
        "bin",
        f"{build_edge_expr('bin - 1')} AS lo",
        f"{build_edge_expr('bin')} AS hi",
        "n",
    )


def _sum_per_bin(counts: DataFrame, all_bins_expr: str) -> DataFrame:
    all_bins = counts.sparkSession.range(1, numPartitions=1).selectExpr(all_bins_expr)
    sum_exprs = {
        name: f"coalesce(sum({name}), 0)"
        for name in counts.columns
        if name not in all_bins.columns
    }
    return (
        union_by_name([counts, all_bins])
        .groupBy(*all_bins.columns)
        .agg(*to_named_columns(**sum_exprs))
    )

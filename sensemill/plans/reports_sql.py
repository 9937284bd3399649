"""DuckDB SQL equivalents of the participant report and cohort chart jobs."""

from __future__ import annotations

from sensemill.plans.coverage_sql import ALL_STREAM_WINDOWS
from sensemill.plans.terms_sql import MISSING_DAYS_CTE, local, statement

_REPORT_CTE = f"""
{MISSING_DAYS_CTE},
compliance AS (
    SELECT part_code_harm, count(answered) - 1 AS ema_count, 70 - ema_count AS ema_missed,
           round(ema_missed * 100 / 70, 2) AS ema_missed_pct,
           min(answered) AS oldest_ema_rec, max(answered) AS latest_ema_rec
    FROM surveys JOIN member_codes USING (code) GROUP BY part_code_harm
),
all_runs AS (
    SELECT part_code_harm,
           array_to_string(list_sort(list(sensor || ':' || first_day || '/' || last_day)), ',') AS all_windows
    FROM ({ALL_STREAM_WINDOWS}) GROUP BY ALL
),
spans AS (
    SELECT part_code_harm, {local("min(ts)")} AS oldest_ps_rec, {local("max(ts)")} AS latest_ps_rec
    FROM records JOIN member_accounts USING (user_id) GROUP BY ALL
),
sensed AS (
    SELECT part_code_harm, nullif(count(day), 0) AS tot_days_ps
    FROM member_accounts LEFT JOIN core_days USING (user_id) GROUP BY ALL
),
gaps AS (
    SELECT part_code_harm, min(day) AS start_date, max(day) AS end_date, count(*) FILTER (n IS NULL) AS n_missed,
           coalesce(string_agg(day, ',' ORDER BY user_id, part_code, day) FILTER (n IS NULL), '') AS dates_no_ps,
           coalesce(string_agg(day_index, ',' ORDER BY user_id, part_code, day) FILTER (n IS NULL), '')
               AS dates_no_ps_idx
    FROM calendar LEFT JOIN core_days USING (user_id, day) GROUP BY part_code_harm
),
study_days AS (
    SELECT part_code_harm, day_index, count(*) FILTER (n IS NULL) AS n_missed
    FROM calendar LEFT JOIN core_days USING (user_id, day) WHERE part_code_harm IS NOT NULL GROUP BY ALL
),
present AS (
    SELECT part_code_harm,
           coalesce(string_agg(day_index, ',' ORDER BY day_index) FILTER (n_missed = 0), '') AS dates_ps_idx
    FROM study_days GROUP BY part_code_harm
),
curve AS (
    SELECT CAST(day_index AS INTEGER) AS day_index, count(*) FILTER (n_missed = 0) AS n_present,
           CAST(coalesce(sum(n_missed), 0) AS BIGINT) AS n_missing
    FROM range(1, 29) AS every_day (day_index) LEFT JOIN study_days USING (day_index) GROUP BY ALL
),
report AS (
    SELECT part_code_harm, ema_count, ema_missed, ema_missed_pct, all_windows, oldest_ema_rec, latest_ema_rec,
           oldest_ps_rec, latest_ps_rec, dates_no_ps, coalesce(n_missed, 0) AS days_no_ps, dates_no_ps_idx,
           tot_days_ps, start_date, end_date
    FROM compliance NATURAL LEFT JOIN all_runs NATURAL LEFT JOIN spans NATURAL LEFT JOIN sensed NATURAL LEFT JOIN gaps
)
"""

_HISTOGRAMS_CTE = """
day_values AS (
    SELECT coalesce(tot_days_ps, 0) AS days, if(min(days) OVER () = max(days) OVER (), 0.5, 0) AS margin,
           min(days) OVER () - margin AS low, max(days) OVER () + margin AS high
    FROM report
),
day_bins AS (
    SELECT CAST(bin AS INTEGER) AS bin, CAST(lo AS DOUBLE) AS lo, CAST(hi AS DOUBLE) AS hi,
           count(*) FILTER (days >= lo AND (days < hi OR bin = 5)) AS n
    FROM (
        SELECT *, low + (high - low) * 0.2 * (bin - 1) AS lo, low + (high - low) * 0.2 * bin AS hi
        FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS bin FROM day_values)
    ) GROUP BY ALL
),
pct_bins AS (
    SELECT n_bins, CAST(bin AS INTEGER) AS bin, lo, hi, count(ema_missed_pct) AS n
    FROM (
        SELECT *, (bin - 1) * 100 / n_bins AS lo, bin * 100 / n_bins AS hi
        FROM (SELECT n_bins, unnest(range(1, n_bins + 1)) AS bin FROM (VALUES (10), (4)) AS choices (n_bins))
    ) LEFT JOIN report ON ema_missed_pct >= lo AND (ema_missed_pct < hi OR ema_missed_pct = 100 AND bin = n_bins)
    GROUP BY ALL
)
"""

PARTICIPANT_REPORT = statement(_REPORT_CTE, "SELECT * FROM report")

SURVEY_COMPLIANCE = statement(
    _REPORT_CTE,
    "SELECT part_code_harm, ema_count, ema_missed, ema_missed_pct FROM compliance",
)

PARTICIPANT_SPANS = statement(
    _REPORT_CTE,
    "SELECT part_code_harm, oldest_ema_rec, latest_ema_rec, oldest_ps_rec, latest_ps_rec FROM report",
)

COVERAGE_WINDOWS_MAP = statement(
    _REPORT_CTE,
    f"""
    SELECT part_code_harm, sensor, string_agg(first_day, ',' ORDER BY first_day, last_day) AS first_days,
           string_agg(last_day, ',' ORDER BY first_day, last_day) AS last_days
    FROM ({ALL_STREAM_WINDOWS}) SEMI JOIN compliance USING (part_code_harm) GROUP BY part_code_harm, sensor
    """,
)

PARTICIPANT_SENSED_DAYS = statement(_REPORT_CTE, "SELECT * FROM sensed")

MISSING_DAY_SUMMARY = statement(
    _REPORT_CTE,
    """
    SELECT part_code_harm, dates_no_ps, coalesce(n_missed, 0) AS days_no_ps, dates_no_ps_idx, dates_ps_idx
    FROM sensed NATURAL LEFT JOIN gaps NATURAL LEFT JOIN present
    """,
)

PRESENT_DAY_INDICES = statement(
    _REPORT_CTE,
    "SELECT part_code_harm, dates_ps_idx FROM sensed NATURAL LEFT JOIN present",
)

STUDY_DAY_COVERAGE = statement(_REPORT_CTE, "SELECT * FROM curve")

STUDY_DAY_COVERAGE_LONG = statement(
    _REPORT_CTE,
    "SELECT day_index, unnest(['present', 'missing']) AS category, unnest([n_present, n_missing]) AS n FROM curve",
)

SENSED_DAYS_HISTOGRAM = statement(
    _REPORT_CTE, _HISTOGRAMS_CTE, "SELECT * FROM day_bins"
)

MISSED_PCT_HISTOGRAM = statement(_REPORT_CTE, _HISTOGRAMS_CTE, "SELECT * FROM pct_bins")

COVERAGE_BOX_SUMMARY = statement(
    _REPORT_CTE,
    """
    hundredths AS (
        SELECT unnest(['tot_days_ps', 'ema_missed_pct']) AS metric,
               round(100 * unnest([coalesce(tot_days_ps, 0), ema_missed_pct])) AS x
        FROM report
    ),
    fenced AS (
        SELECT *, x BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS inside
        FROM (SELECT *, quantile_cont(x, [0.25, 0.5, 0.75]) OVER (PARTITION BY metric) AS q FROM hundredths)
    )
    """,
    """
    SELECT metric, count(*) AS n, q[1] / 100 AS q1, q[2] / 100 AS median, q[3] / 100 AS q3,
           min(x) FILTER (inside) / 100 AS whisker_low, max(x) FILTER (inside) / 100 AS whisker_high,
           count(*) FILTER (NOT inside) AS n_outliers
    FROM fenced GROUP BY metric, q
    """,
)

COHORT_YIELD_CHARTS = statement(
    _REPORT_CTE,
    _HISTOGRAMS_CTE,
    """
    SELECT 'days_missing' AS chart, day_index AS bar, n_missing AS n FROM curve
    UNION ALL SELECT 'days_present', day_index, n_present FROM curve
    UNION ALL SELECT 'missed_pct_' || n_bins, bin, n FROM pct_bins
    UNION ALL SELECT 'sensed_days', bin, coalesce(n, 0)
              FROM (SELECT unnest([1, 2, 3, 4, 5]) AS bin) LEFT JOIN day_bins USING (bin)
    """,
)

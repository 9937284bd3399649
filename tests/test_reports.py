"""Tests for identity, coverage, the participant report and cohort charts, with hand-computed expected values."""

from __future__ import annotations

from datetime import date, datetime

from sensemill import StudyConfig
from sensemill.operators import cohort, coverage, identity, report
from tests.builders import (
    make_enrolled_df,
    make_record,
    make_records_df,
    make_surveys_df,
)
from tests.support import collect_sorted_rows


def make_january_dates(*days: int) -> list[date]:
    return [date(2024, 1, day) for day in days]


def sensed(account: str, sensor: str, *days: int) -> list[dict]:
    return [
        make_record(account, sensor, f"{day} 12:00")
        for day in make_january_dates(*days)
    ]


def make_survey_responses(code: str, *days: int | None) -> list[tuple]:
    return [(code, day and f"2024-01-{day:02} 09:00:00") for day in days]


def test_participants_are_identified_by_code_prefix(spark):
    codes = [
        "MC_1001_a",
        "MC_10012",
        "BMC_2002",
        "tester",
        "mc_1001",
        " MC_1001",
        "MC_１001",
        None,
    ]
    enrolled_df = make_enrolled_df(
        spark, [(str(i), code) for i, code in enumerate(codes)] * 2
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            enrolled_df, "user_id", "part_code_harm", "is_participant"
        )
    ] == [
        *[("MC_1001", True), ("MC_1001", True), ("BMC_2002", True)],
        *[(None, False)] * 4,
        (None, None),
    ]


def test_study_starts_on_second_survey_date(spark):
    days_by_code = {
        "same day": (3, 1, 1),
        "only tutorial": (1,),
        "one untimed": (5, None, 9),
        "two untimed": (None, None, 1),
    }
    surveys_df = make_surveys_df(
        spark,
        [
            row
            for code, days in days_by_code.items()
            for row in make_survey_responses(code, *days)
        ],
    )
    overview_df = identity.build_participant_overview(
        make_enrolled_df(spark, [("a", code) for code in days_by_code]), surveys_df
    )
    assert collect_sorted_rows(overview_df, "part_code", "start_date", "end_date") == [
        ("one untimed", date(2024, 1, 5), date(2024, 2, 1)),
        ("only tutorial", None, None),
        ("same day", date(2024, 1, 1), date(2024, 1, 28)),
        ("two untimed", None, None),
    ]


def test_compliance_is_unclamped_and_shared_codes_are_not_double_counted(spark):
    responses = (
        make_survey_responses("MC_0001", *[1] * 42)
        + make_survey_responses("MC_0002", *[1] * 73)
        + make_survey_responses("MC_0003", None)
    )
    surveys_df = make_surveys_df(spark, responses)
    enrolled_df = make_enrolled_df(
        spark, [("a", "MC_0001"), ("b", "MC_0001"), ("c", "MC_0002"), ("d", "MC_0003")]
    )
    assert collect_sorted_rows(
        report.compute_survey_compliance(surveys_df, enrolled_df)
    ) == [
        ("MC_0001", 41, 29, 41.43),
        ("MC_0002", 72, -2, -2.86),
        ("MC_0003", -1, 71, 101.43),
    ]


def test_participant_report_with_two_devices_and_custom_config(spark):
    config = StudyConfig(zone="Asia/Tokyo", study_days=4, expected_surveys=8)
    records = (
        sensed("a", "SCREEN", 1, 2, 2, 3, 9)
        + sensed("a", "SMS", 4)
        + sensed("b", "SCREEN", 2, 5)
    )
    surveys_df = make_surveys_df(
        spark,
        make_survey_responses("MC_1001", 1, 2)
        + make_survey_responses("MC_1001_b", 2, 3)
        + make_survey_responses("MC_7777", 1, 2),
    )
    enrolled_df = make_enrolled_df(
        spark, [("a", "MC_1001"), ("b", "MC_1001_b"), ("c", "MC_2002")]
    )
    daily_df = coverage.daily_counts(make_records_df(spark, records), config)
    (row,) = report.participant_report(
        daily_df, surveys_df, enrolled_df, config
    ).collect()
    assert row.asDict(recursive=True) == {
        "part_code_harm": "MC_1001",
        "ema_count": 3,
        "ema_missed": 5,
        "ema_missed_pct": 62.5,
        "all_windows": {
            "EMA": {"min": make_january_dates(1, 2), "max": make_january_dates(2, 3)},
            "SCREEN": {
                "min": make_january_dates(1, 2, 5, 9),
                "max": make_january_dates(3, 2, 5, 9),
            },
            "SMS": {"min": make_january_dates(4), "max": make_january_dates(4)},
        },
        "oldest_ema_rec": datetime(2024, 1, 1, 9),
        "latest_ema_rec": datetime(2024, 1, 3, 9),
        "oldest_ps_rec": datetime(2024, 1, 1, 21),
        "latest_ps_rec": datetime(2024, 1, 9, 21),
        "dates_no_ps": make_january_dates(4, 5, 3, 4, 6),
        "days_no_ps": 5,
        "dates_no_ps_idx": [3, 4, 1, 2, 4],
        "tot_days_ps": 6,
        "start_date": date(2024, 1, 2),
        "end_date": date(2024, 1, 6),
    }


def test_report_deduplicates_shared_codes_and_accounts_for_participant_with_many_codes(
    spark,
):
    accounts_df = spark.range(40_000).selectExpr(
        "string(id div 2) AS object_id", "'MC_1001_' || id % 20000 AS nickname"
    )
    datestamp_expr = "explode(array(timestamp_ntz'2024-01-01 09:00', timestamp_ntz'2024-01-02 09:00')) AS datestamp"
    surveys_df = (
        accounts_df.select("nickname")
        .distinct()
        .selectExpr("nickname AS participantcode", datestamp_expr)
    )
    daily_df = coverage.daily_counts(
        make_records_df(spark, sensed("7", "SCREEN", 2, 9))
    )
    report_df = report.participant_report(
        daily_df,
        surveys_df,
        identity.enrolments(accounts_df),
        StudyConfig(study_days=2),
    )
    count_exprs = (
        "ema_count",
        "size(all_windows.EMA.min)",
        "size(all_windows.SCREEN.min)",
        "tot_days_ps",
        "days_no_ps",
    )
    assert collect_sorted_rows(report_df.selectExpr(*count_exprs)) == [
        (39_999, 20_000, 2, 2, 79_998)
    ]


def make_cohort_df(spark, sensed_days: list[int | None], missed_pcts: list[float]):
    return spark.createDataFrame(
        list(zip(sensed_days, missed_pcts)), "tot_days_ps bigint, ema_missed_pct double"
    )


def test_histogram_bins_are_left_inclusive_and_last_bin_is_closed(spark):
    cohort_df = make_cohort_df(spark, [None, 3, 9, 15], [-2.86, 0.0, 25.0, 100.0])
    assert [
        n
        for *_, n in collect_sorted_rows(cohort.build_sensed_days_histogram(cohort_df))
    ] == [1, 1, 0, 1, 1]
    assert [
        n
        for *_, n in collect_sorted_rows(
            cohort.build_missed_pct_histogram(cohort_df, [4])
        )
    ] == [1, 1, 0, 1]


def test_single_distinct_value_falls_in_middle_bin(spark):
    histogram = collect_sorted_rows(
        cohort.build_sensed_days_histogram(make_cohort_df(spark, [7, 7], [0.0, 0.0]))
    )
    assert histogram == [
        (1, 6.5, 6.7, 0),
        (2, 6.7, 6.9, 0),
        (3, 6.9, 7.1, 2),
        (4, 7.1, 7.3, 0),
        (5, 7.3, 7.5, 0),
    ]


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    cohort_df = make_cohort_df(spark, [1, 2, 3, 4, 100], [0.0, 0.1, 0.2, 0.3, 0.6])
    assert collect_sorted_rows(cohort.compute_box_plot_stats(cohort_df)) == [
        ("ema_missed_pct", 5, 0.1, 0.2, 0.3, 0.0, 0.6, 0),
        ("tot_days_ps", 5, 2.0, 3.0, 4.0, 1.0, 4.0, 1),
    ]

"""Check physical query plans for scalability: pushdown, column pruning, shuffles, broadcasts and skew handling."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import DataFrame

from sensemill import open_study
from sensemill.operators import decoding, identity, report, timelines
from sensemill.plans import analyses, coverage, events, reports, sensors
from sensemill.plans import identity as identity_jobs
from sensemill.sources.csv_blocks import read_csv
from sensemill.sources.uploads import join_selected_uploads
from tests.builders import write_files
from tests.support import collect_sorted_rows


def get_query_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@pytest.fixture(scope="module")
def unbroadcast(spark):
    """Return a session with automatic broadcast joins disabled and a 1 KB AQE skew threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return session


@pytest.mark.parametrize(
    "job",
    [
        reports.participant_report,
        reports.coverage_box_summary,
        reports.study_day_coverage,
        coverage.all_stream_windows,
        coverage.days_recovered_by_new_events,
        coverage.hourly_sensing_gaps,
        identity_jobs.mistyped_code_matches,
        identity_jobs.multi_device_accounts,
        analyses.survey_context_features,
        analyses.missed_location_pings,
        analyses.daily_communication,
        sensors.sensor_device_info,
    ],
    ids=lambda job: job.__name__,
)
def test_plan_has_no_python_udf_broadcast_cross_join_or_single_partition(
    unbroadcast, odd_dump, job
):
    plan = get_query_plan(job(unbroadcast, str(odd_dump)))
    assert not re.search(
        "Python|MapInArrow|Broadcast|CartesianProduct|SinglePartition", plan
    )


def test_report_scans_sensor_records_once_with_column_pruning(spark, odd_dump):
    plan = get_query_plan(reports.participant_report(spark, str(odd_dump)))
    assert sorted(re.findall("ReadSchema: struct<(.*)>", plan)) == [
        "datestamp:string,participantcode:string",
        "object_id:string,nickname:string",
        "participantcode:string,datestamp:string",
        "user_id:string,sensor:string,ts:timestamp",
    ]


@pytest.mark.parametrize("wanted", ["tot_days_ps", "ema_missed_pct", "misses_per_day"])
def test_report_counts_avoid_per_participant_collect_aggregates(
    spark, odd_dump, wanted
):
    study = open_study(spark, str(odd_dump))
    summary_df = report.build_participant_summary(
        study.daily_counts(), study.surveys(), study.enrolments()
    )
    aggregates = re.findall(
        r"Keys \[1\]: \[part_code_harm.*\n(Functions.*)",
        get_query_plan(summary_df.select(wanted)),
    )
    assert aggregates and "collect_" not in "".join(aggregates)


@pytest.mark.parametrize(
    "job",
    [
        coverage.missing_sensing_days,
        analyses.missed_location_pings,
        analyses.survey_context_features,
    ],
    ids=lambda job: job.__name__,
)
def test_sensor_filter_is_pushed_down(spark, odd_dump, job):
    filters = re.findall(
        r"PushedFilters: (.*)\nReadSchema: .*sensor",
        get_query_plan(job(spark, str(odd_dump))),
    )
    assert filters and all("In(sensor" in pushed for pushed in filters)


def test_decoding_pushes_down_filters_and_parses_once_without_shuffle(spark, odd_dump):
    plan = get_query_plan(sensors.sensor_brightness(spark, str(odd_dump)))
    assert "EqualTo(event_id,13)" in plan and "android_events" not in plan
    assert plan.count("from_json") == 1 and "Exchange" not in plan


def test_filtering_on_decode_status_does_not_reparse_json(spark, odd_dump):
    status_df = decoding.with_decode_status(open_study(spark, str(odd_dump)).events())
    assert get_query_plan(decoding.rejects(status_df)).count(
        "from_json"
    ) == get_query_plan(status_df).count("from_json")


def test_core_sensors_share_one_scan_per_log(spark, odd_dump):
    assert (
        get_query_plan(events.core_sensing_events(spark, str(odd_dump))).count(
            "ReadSchema"
        )
        == 3
    )


def test_finished_upload_content_is_not_shuffled(unbroadcast):
    files_df = unbroadcast.range(5000).selectExpr(
        "concat(id, '.db') AS upload", "binary(string(id)) AS file_bytes"
    )
    selected_df = files_df.filter("upload LIKE '%77.db'").select("upload")
    broadcast_df = join_selected_uploads(files_df, selected_df)
    prefiltered_df = join_selected_uploads(files_df, selected_df, most_broadcast=10)
    assert "hashpartitioning" not in get_query_plan(broadcast_df)
    assert re.search(
        r"Exchange \(\d+\)\n.*BroadcastHashJoin LeftSemi",
        get_query_plan(prefiltered_df),
    )
    assert (
        collect_sorted_rows(broadcast_df)
        == collect_sorted_rows(prefiltered_df)
        == collect_sorted_rows(files_df.filter("upload LIKE '%77.db'"))
    )


def test_joins_split_skewed_account_partition(unbroadcast):
    records_df = unbroadcast.range(90_000, numPartitions=8).selectExpr(
        "string(if(id % 3 = 0, 0, id % 3000)) AS user_id",
        "'LOCATION' AS sensor",
        "timestamp_seconds(hash(id)) AS ts",
    )
    accounts_df = unbroadcast.range(3000).selectExpr(
        "id AS line_no",
        "string(id) AS object_id",
        "concat('MC_', id + 1000) AS nickname",
    )
    enriched_df = identity.attach_participant(
        records_df, identity.enrolments(accounts_df), "user_id"
    )
    timeline_df = timelines.build_event_timeline(
        records_df, accounts_df.withColumnRenamed("object_id", "user_id")
    )
    for joined_df in (enriched_df, timeline_df):
        assert joined_df.toArrow().num_rows == 90_000
        assert "skew=true" in get_query_plan(joined_df)


@pytest.mark.parametrize("block_bytes", ["128m", "16k"])
def test_csv_input_is_not_broadcast_unless_measured_below_threshold(
    spark, tmp_path, block_bytes
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    session.conf.set("spark.sql.files.maxPartitionBytes", block_bytes)
    extracts = {
        "roster.csv": "line_no,user_id,nickname\n1,a,early\n2,a,late\n",
        "records.csv": "user_id,sensor,ts\n"
        + "".join(f"{'ab'[n % 2]},LOCATION,{n}\n" for n in range(30_000)),
    }
    folder = write_files(tmp_path, extracts)
    roster_df, records_df = (read_csv(session, f"{folder}/{name}") for name in extracts)
    timeline_df = timelines.build_event_timeline(records_df, roster_df)
    assert "Broadcast" not in get_query_plan(timeline_df)
    assert collect_sorted_rows(timeline_df) == sorted(
        ("a", "late", "LOCATION", str(n)) for n in range(0, 30_000, 2)
    )
    joined_df = roster_df.join(records_df, "user_id", "left")
    assert joined_df.toArrow().num_rows == 30_000
    assert "Broadcast" not in get_query_plan(joined_df)

"""Track study progress per enrolled participant code from a stream of surveys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sensemill.functions.expressions import to_named_columns
from sensemill.operators.surveys import DAY_ROLLUP_AGGS, survey_days, survey_progress
from sensemill.schemas import SURVEY_DAYS, SURVEY_PROGRESS
from sensemill.session import materialize
from sensemill.sources.store import StudyStore
from sensemill.streaming.runner import start
from sensemill.streaming.state import BucketedTable, create_result_and_state_tables

_PROGRESS_SCHEMA = (
    "participantcode string, part_code_harm string, n_surveys bigint, last_time timestamp_ntz, start_date date, "
    "n_in_window bigint, bucket int"
)
_DAY_SCHEMA = "participantcode string, day date, n bigint, first_time timestamp_ntz, last_time timestamp_ntz, bucket int"


def start_survey_progress_stream(
    surveys: DataFrame, enrolled: DataFrame, store: StudyStore, every: str | None = None
) -> StreamingQuery:
    """Maintain ``survey_progress``: each enrolled code's survey count, start date and count within its study window.

    A late survey can shift the start date and thus the whole window, so the state holds daily counts per code. It also
    covers codes that are not enrolled yet, which appear in the result once they are in ``enrolled``.
    """
    create_result_and_state_tables(
        store, {SURVEY_PROGRESS: _PROGRESS_SCHEMA, SURVEY_DAYS: _DAY_SCHEMA}
    )
    state_table, result_table = (
        BucketedTable(store, table, "participantcode")
        for table in (SURVEY_DAYS, SURVEY_PROGRESS)
    )
    enrolled_codes = enrolled.selectExpr(
        "part_code AS participantcode", "part_code_harm"
    ).distinct()
    # Codes may have been enrolled or withdrawn since the last run. The first batch rebuilds their buckets too.
    expected_codes = (
        store.read(SURVEY_DAYS)
        .select("participantcode")
        .intersect(enrolled_codes.select("participantcode"))
    )
    existing_codes = store.read(SURVEY_PROGRESS).select("participantcode")
    stale_buckets = result_table.buckets_of(
        expected_codes.subtract(existing_codes).union(
            existing_codes.subtract(expected_codes)
        )
    )

    def aggregate_by_day(daily_counts: DataFrame) -> DataFrame:
        return daily_counts.groupBy("participantcode", "day").agg(
            *to_named_columns(**DAY_ROLLUP_AGGS)
        )

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        buckets = stale_buckets | state_table.merge(
            materialize(survey_days(batch_df)), aggregate_by_day, batch_id
        )
        progress = survey_progress(state_table.read(buckets), store.config)
        if result_table.replace(
            buckets, enrolled_codes.join(progress, "participantcode"), batch_id
        ):
            stale_buckets.clear()

    return start(
        surveys.select("participantcode", "datestamp"),
        store,
        SURVEY_PROGRESS,
        process_batch,
        every,
    )

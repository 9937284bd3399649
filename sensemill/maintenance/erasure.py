"""Erasure of accounts, such as testers or withdrawn participants, from every table in a store.

Rows are linked to an account by ``user_id``, the coaching app's wrapped id, a survey code or, for rejected events,
the raw event log. The ledger retains the paths of erased uploads so that they are not ingested again.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensemill import schemas
from sensemill.functions.expressions import to_named_columns
from sensemill.functions.identifiers import unwrap_object_id
from sensemill.ingest.daily_summary import refresh_daily_summary
from sensemill.ingest.inventory import account_of
from sensemill.ingest.refresh import write_report
from sensemill.operators.combine import union_by_name
from sensemill.session import materialize, materialize_lookup, run_concurrently
from sensemill.sources.store import StudyStore
from sensemill.sources.study_data import StoredStudy, is_derived_from_sensor_tables
from sensemill.streaming.coverage import refresh_live_coverage

# Rows in other tables are looked up through these, so they are rewritten last to let a rerun finish an interrupted run.
_ACCOUNT_LOOKUP_TABLES = (schemas.RAW_EVENTS, schemas.ACCOUNTS)

_WRITE_PARTITION = "regexp_extract(input_file_name(), '.*/(_write=[^/]+)/')"


class ErasureResult(NamedTuple):
    """Result of an erasure.

    Attributes:
        losses: Row counts ``n_before`` and ``n_erased`` for each ``table_name`` that can contain account data.
        left_behind: Unreferenced folders that may still contain erased rows. The library never deletes folders written
            by earlier runs, so the erasure is final only once these have been deleted separately.
    """

    losses: DataFrame
    left_behind: list[str]


def erase_accounts(
    store: StudyStore, accounts: DataFrame | Iterable[str]
) -> ErasureResult:
    """Delete the accounts' rows from every table and record the row counts in the ``erasures`` table.

    Surveys are deleted only if every account enrolled under their code is erased. Rows without an account are kept.
    Only folders containing an erased row are rewritten. Rerunning completes an interrupted erasure and is otherwise a no-op.

    Args:
        accounts: A DataFrame with a ``user_id`` column, or a small collection of account ids.
    """
    if not isinstance(accounts, DataFrame):
        accounts = store.spark.createDataFrame(
            [(account,) for account in accounts], "user_id string"
        )
    unwrapped_ids = accounts.selectExpr(f"{unwrap_object_id('user_id')} AS user_id")
    target_accounts = materialize_lookup(
        unwrapped_ids.filter("user_id <> ''").distinct()
    )
    keys_by_table = {
        table: key_spec
        for table in store.tables()
        if (key_spec := _find_keys_to_erase(store, table, target_accounts))
    }
    if not keys_by_table:
        raise ValueError(f"{store.root.path} has no table with accounts")

    def flag_rows_to_erase(table: str, folders: list[str] | None = None) -> DataFrame:
        key_expr, keys_df = keys_by_table[table]
        df = store.read(table, folders).selectExpr(
            f"{key_expr} AS owner", f"{_WRITE_PARTITION} AS write", "struct(*) AS row"
        )
        return df.join(keys_df.toDF("erased"), F.expr("owner = erased"), "left")

    def count_rows_to_erase(table: str) -> DataFrame:
        writes_expr = "collect_set(write) FILTER (WHERE erased IS NOT NULL)"
        totals = flag_rows_to_erase(table).agg(
            *to_named_columns(
                n_before="count(*)", n_erased="count(erased)", writes=writes_expr
            )
        )
        return totals.selectExpr(
            f"'{table}' AS table_name", f"{store.version(table)} AS version", "*"
        )

    def rewrite_table(table: str) -> None:
        folders = [
            folder
            for folder in store.folders(table)
            if folder.split("/")[1] in affected_writes[table]
        ]
        store.replace_folders(
            table,
            folders,
            flag_rows_to_erase(table, folders).filter("erased IS NULL").select("row.*"),
        )

    erasure_counts = materialize(union_by_name(map(count_rows_to_erase, keys_by_table)))
    affected_writes = {
        row.table_name: set(row.writes)
        for row in erasure_counts.filter("n_erased > 0").collect()
    }
    if affected_writes:
        _record_erasures(store, erasure_counts.filter("n_erased > 0").drop("writes"))
    for is_lookup in (False, True):
        run_concurrently(
            store.spark,
            rewrite_table,
            [
                table
                for table in affected_writes
                if (table in _ACCOUNT_LOOKUP_TABLES) == is_lookup
            ],
        )
    _rebuild_aggregates(store)
    return ErasureResult(
        erasure_counts.drop("version", "writes"),
        store.root.remove_own(store.unused_folders()),
    )


def find_accounts_without_participant(store: StudyStore) -> DataFrame:
    """Return the ``user_id`` of every account, across all tables, that is not enrolled under a participant code."""
    tables = {table: store.read(table) for table in store.tables()}
    account_exprs = {table: account_of(table, df) for table, df in tables.items()}
    user_id_dfs = [
        tables[table].selectExpr(f"{expr} AS user_id")
        for table, expr in account_exprs.items()
        if expr
    ]
    participants = StoredStudy(store).enrolments().filter("is_participant")
    return (
        union_by_name(user_id_dfs)
        .filter("user_id <> ''")
        .distinct()
        .join(participants, "user_id", "left_anti")
    )


def _find_keys_to_erase(
    store: StudyStore, table: str, target_accounts: DataFrame
) -> tuple[str, DataFrame] | None:
    """Return the table's key expression and the distinct keys to erase, or ``None`` if it is not linked to accounts."""
    df = store.read(table)
    event_key = "struct(platform, upload, row_no)"
    if account_expr := account_of(table, df):
        return account_expr, target_accounts
    if "participantcode" in df.columns and store.exists(schemas.ACCOUNTS):
        enrolments = StoredStudy(store).enrolments().filter("part_code <> ''")
        retained_codes = enrolments.join(
            target_accounts, "user_id", "left_anti"
        ).select("part_code")
        return "participantcode", enrolments.select("part_code").subtract(
            retained_codes
        )
    if table == schemas.REJECTED_EVENTS and store.exists(schemas.RAW_EVENTS):
        rejected_events = (
            store.read(schemas.RAW_EVENTS)
            .filter("reason IS NOT NULL")
            .join(target_accounts, "user_id")
        )
        return event_key, rejected_events.selectExpr(event_key).distinct()
    return None


def _record_erasures(store: StudyStore, erasure_counts: DataFrame) -> None:
    """Upsert counts by table and version ahead of the delete, so a rerun overwrites the entry of an unmodified table."""
    if store.exists(schemas.ERASURES):
        erasure_counts = (
            store.read(schemas.ERASURES)
            .join(erasure_counts, ["table_name", "version"], "left_anti")
            .unionByName(erasure_counts)
        )
    store.replace(schemas.ERASURES, erasure_counts)


def _rebuild_aggregates(store: StudyStore) -> None:
    """Recompute the store's existing cross-account aggregates, which cannot be filtered by account."""
    if is_derived_from_sensor_tables(store, schemas.DAILY_SUMMARY):
        refresh_daily_summary(store)
    if any(
        is_derived_from_sensor_tables(store, table)
        for table in schemas.LIVE_COVERAGE_TABLES
    ):
        refresh_live_coverage(store)
    if store.exists(schemas.REPORT):
        write_report(store, batch=f"erasure-{store.version(schemas.ERASURES)}")

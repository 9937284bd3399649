"""Load the survey and coaching exports. Exports are full snapshots, so each load overwrites the previous one."""

from __future__ import annotations

import re
from functools import partial

from pyspark.sql import DataFrame

from sensemill.operators.coaching import extract_discharge_dates, trim_variable_history
from sensemill.operators.surveys import union_survey_versions
from sensemill.schemas import ACCOUNTS, START_TIMES, STUDY_TABLES, SURVEYS, VARIABLES
from sensemill.session import run_concurrently
from sensemill.sources.csv_files import find_exports, read_export
from sensemill.sources.store import StudyStore

# Map the coaching server's table and column names to the store's, for the two exports that the reports use.
COACHING_TABLE_NAMES = {
    "participant": ACCOUNTS,
    "participantvariablewithvalue": VARIABLES,
}
COACHING_COLUMN_NAMES = {
    ACCOUNTS: {"_id": "object_id"},
    VARIABLES: {
        "_id": "object_id",
        "name": "var_name",
        "value": "var_value",
        "formervariablevalues": "former_values",
    },
}


def load_survey_exports(store: StudyStore, folder: str) -> None:
    """Overwrite the ``ema`` table with all survey exports in a folder, unioned by column name.

    Each export is one questionnaire version, named after its file with any ``ema_`` prefix removed.
    """
    exports = _list_exports(store, folder)
    dfs = run_concurrently(store.spark, partial(_read, store), exports.values())
    versions = {name.removeprefix("ema_"): df for name, df in zip(exports, dfs)}
    if len(versions) < len(exports):
        raise ValueError(f"Two of the exports {sorted(exports)} name the same version")
    store.replace(SURVEYS, union_survey_versions(versions))


def load_coaching_exports(store: StudyStore, folder: str) -> list[str]:
    """Overwrite one table per coaching export in a folder, and return the names of the tables written.

    Variables are stored with trimmed histories, and their discharge dates are extracted to ``start_times``.
    """
    paths = {}
    for name, path in _list_exports(store, folder).items():
        table = re.sub(r"[^a-z0-9]+", "_", name.lower()).strip("_")
        table = COACHING_TABLE_NAMES.get(table, table)
        if table in paths or table in STUDY_TABLES:
            raise ValueError(
                f"The export {name!r} would replace the table {table!r}, which holds other data"
            )
        paths[table] = path

    def load_table(table: str) -> None:
        df = _read(store, paths[table]).withColumnsRenamed(
            COACHING_COLUMN_NAMES.get(table, {})
        )
        if table == VARIABLES:
            _store_variables(store, df)
        else:
            store.replace(table, df)

    run_concurrently(store.spark, load_table, paths)
    return [*paths, START_TIMES] if VARIABLES in paths else list(paths)


def _read(store: StudyStore, path: str) -> DataFrame:
    return read_export(store.spark, path, store.config.export_types)


def _store_variables(store: StudyStore, variables: DataFrame) -> None:
    store.replace(VARIABLES, trim_variable_history(variables, store.config))
    store.replace(
        START_TIMES, extract_discharge_dates(store.read(VARIABLES), store.config)
    )


def _list_exports(store: StudyStore, folder: str) -> dict[str, str]:
    if exports := find_exports(store.spark, folder):
        return exports
    raise ValueError(f"No CSV export in {folder}")

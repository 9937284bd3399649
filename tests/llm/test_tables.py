from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from sensemill.llm.tables import clear_scratch, numbered, deduplicate_by_id, stored
from sensemill.session import CHECKPOINT_DIR_KEY
from tests.support import collect_sorted_rows


def test_deduplicate_by_id_keeps_one_row_regardless_of_other_columns(spark):
    rows = [
        (1, "a", {"k": 9}),
        (1, "b", {"k": 1}),
        (1, "b", {"k": 2}),
        (None, "c", {}),
    ] + [(2, None, None)] * 2
    df = spark.createDataFrame(
        rows, "doc_id long, text string, `row.id` map<string, int>"
    )
    assert collect_sorted_rows(deduplicate_by_id(df)) == [
        (1, "b", [("k", 2)]),
        (2, None, None),
    ]


def test_row_numbers_are_consecutive_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df, row_count = numbered(session.range(1000), F.desc("id"))
    assert len(numbered_df.inputFiles()) > 1 and row_count == 1000
    assert collect_sorted_rows(numbered_df) == [(i, 999 - i) for i in range(1000)]


def test_scratch_tables_use_checkpoint_dir_and_cleanup_preserves_other_runs(
    spark, tmp_path: Path
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_DIR_KEY, str(tmp_path))
    (tmp_path / "corpus-of-another-run").mkdir()
    assert all(
        str(tmp_path) in file
        for file in stored(session.range(3), "numbers").inputFiles()
    )
    clear_scratch(session)
    assert [path.name for path in tmp_path.glob("corpus-*")] == [
        "corpus-of-another-run"
    ]

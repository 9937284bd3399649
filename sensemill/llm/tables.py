"""DataFrame utilities shared by several operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensemill.functions.expressions import let
from sensemill.session import get_scratch_root, session_settings
from sensemill.sources.filesystem import Folder, escape_glob_path

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SCRATCH_PREFIX = "corpus-"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame as Parquet in the shared scratch directory and read it back.

    The table survives executor loss, so its upstream shuffle files are freed immediately. Unlike a checkpoint, it
    supports column pruning, and Spark can use its file sizes to decide whether to broadcast it in a join.
    """
    spark = rows.sparkSession
    path = Folder(spark, get_scratch_root(spark)).make_folder(
        f"{_SCRATCH_PREFIX}{purpose}-{uuid.uuid4().hex}"
    )
    with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(path, "append")
    return spark.read.schema(rows.schema).parquet(escape_glob_path(path))


def materialize_for_merge_join(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame with :func:`stored` and add a sort-merge join hint.

    Use this for tables that grow with the corpus. They are too large to broadcast in production, and their array
    columns take many times more memory than their file sizes suggest.
    """
    return stored(rows, purpose).hint("merge")


def clear_scratch(spark: SparkSession) -> None:
    """Delete the tables written by :func:`stored` in this run. Results depend on them, so write results out first."""
    root = Folder(spark, get_scratch_root(spark))
    root.remove_own(root / name for name in root.glob(f"{_SCRATCH_PREFIX}*"))


def deduplicate_by_id(
    rows: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Drop rows with a null ``key`` and keep one row per key: the one whose ``content`` sorts last.

    The keys are checked for duplicates first, which avoids shuffling the content when they are already unique.
    """
    valid_rows = rows.filter(F.col(key).isNotNull())
    if valid_rows.groupBy(key).count().filter("count > 1").isEmpty():
        return valid_rows
    keyed_rows = valid_rows.select(F.col(key).alias("id"), F.struct("*").alias("row"))
    sort_key = F.struct(F.col("row")[content], F.col("row").cast("string"))
    return (
        keyed_rows.groupBy("id")
        .agg(F.max_by("row", sort_key).alias("row"))
        .select("row.*")
    )


def select_doc_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` after deduplicating with :func:`deduplicate_by_id`."""
    return deduplicate_by_id(docs).select(
        F.col("doc_id").cast("long"), F.col("text").cast("string")
    )


def bind_lines(text: str, expression: str) -> str:
    """Build a SQL expression that binds ``lines`` to the lines of ``text``, so the text is split only once."""
    return let("lines", rf"split({text}, '\n')", expression)


def numbered(rows: DataFrame, *order_by: Column | str) -> tuple[DataFrame, int]:
    """Add a zero-based global row number as ``position``, and return the DataFrame and its row count.

    The sort is distributed, and only one summary row per partition is collected to the driver.
    """
    index_cols = {
        "part": F.spark_partition_id(),
        "position": F.monotonically_increasing_id(),
    }
    ordered = stored(rows.orderBy(*order_by).withColumns(index_cols), "numbered")
    partition_stats = sorted(
        ordered.groupBy("part").agg(F.min("position"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1].part + 1 if partition_stats else 1)
    total_rows = 0
    for partition_id, min_position, row_count in partition_stats:
        offsets[partition_id] = total_rows - min_position
        total_rows += row_count
    offset = F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[part]")
    return (
        ordered.withColumn("position", F.col("position") + offset).drop("part"),
        total_rows,
    )

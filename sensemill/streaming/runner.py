"""Helpers for reading folders as streams and writing micro-batches to a store exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sensemill.sources.store import StudyStore


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """Stream the Parquet files under a folder recursively, reading at most ``max_files`` per micro-batch."""
    # The default ``maxFileAge`` would ignore files more than a week older than the newest one.
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFileAge="100000d"
    ).schema(schema)
    return (
        reader.option("maxFilesPerTrigger", max_files) if max_files else reader
    ).parquet(folder)


def start(
    stream: DataFrame,
    store: StudyStore,
    table: str,
    process_batch: Callable[[DataFrame, str], None],
    every: str | None,
) -> StreamingQuery:
    """Start a streaming query that writes to a table, resuming from the table's checkpoint.

    Args:
        process_batch: Called with each micro-batch and its ID, which is stable if the batch is replayed after a failure.
        every: Trigger interval, such as ``"10 minutes"``. If ``None``, the query processes all available data
            and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(
            lambda batch_df, epoch_id: process_batch(batch_df, f"stream-{epoch_id}")
        )
        .option("checkpointLocation", store.checkpoint_folder(table))
        .trigger(**trigger)
        .start()
    )

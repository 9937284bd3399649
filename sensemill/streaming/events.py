"""Streaming event deduplication. Phones log duplicate events and resend them in later uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sensemill.operators.envelope import PAYLOAD_BYTES
from sensemill.schemas import DISTINCT_EVENTS
from sensemill.session import session_settings
from sensemill.sources.store import StudyStore
from sensemill.streaming.runner import start

# Duplicates can arrive arbitrarily late, so state never expires. RocksDB keeps it on disk and checkpoints only changes.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_event_deduplication_stream(
    events: DataFrame, store: StudyStore, every: str | None = None
) -> StreamingQuery:
    """Deduplicate a stream of events and append them to ``distinct_events``, dropping any without account or timestamp.

    The deduplication key is platform, account, timestamp, event code and payload. The state stores only the payload's
    SHA-256 digest. As for any stream, ``spark.sql.shuffle.partitions`` at the first run fixes the state's partitioning.
    """
    valid_events = events.filter(
        "user_id IS NOT NULL AND timestamp IS NOT NULL"
    ).selectExpr(
        "platform", "user_id", "timestamp", "event_id", f"{PAYLOAD_BYTES} AS event_data"
    )
    deduplicated = (
        valid_events.selectExpr("*", "unhex(sha2(event_data, 256)) AS digest")
        .dropDuplicates(["platform", "user_id", "timestamp", "event_id", "digest"])
        .drop("digest")
    )

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        if not store.append(DISTINCT_EVENTS, batch_df, batch_id):
            # State is only updated when the batch is evaluated, so force evaluation of a replayed batch.
            batch_df.write.format("noop").mode("append").save()

    store.create(DISTINCT_EVENTS, valid_events.schema.toNullable())
    with session_settings(events.sparkSession, _ROCKSDB_STATE_STORE_CONF):
        return start(deduplicated, store, DISTINCT_EVENTS, process_batch, every)

"""State and result tables for the live views.

A stateful operator would shuffle all rows of a hot key to one task. With the state in a table, each batch is
pre-aggregated, and only a few summary rows per key are merged into the state.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from sensemill.functions.expressions import columns, is_in
from sensemill.sources.store import StudyStore


@dataclass(frozen=True)
class BucketedTable:
    """A table partitioned by a hash ``bucket`` of its key, so a batch reads and rewrites only the affected partitions."""

    store: StudyStore
    name: str
    key: str

    def with_bucket(self, df: DataFrame) -> DataFrame:
        """Add a ``bucket`` column computed from the hash of the key."""
        return df.withColumns(
            columns(
                bucket=f"int(pmod(xxhash64({self.key}), {self.store.config.live_buckets}))"
            )
        )

    def buckets_of(self, df: DataFrame) -> set[int]:
        """Return the distinct buckets that the keys in ``df`` hash to."""
        return {
            bucket
            for (bucket,) in self.with_bucket(df).select("bucket").distinct().collect()
        }

    def read(self, buckets: Collection[int]) -> DataFrame:
        """Read the rows in the given buckets."""
        return (
            self.store.read(self.name).filter(is_in("bucket", buckets)).drop("bucket")
        )

    def replace(self, buckets: Collection[int], df: DataFrame, batch: str) -> bool:
        """Overwrite the given buckets with ``df``, using its ``bucket`` column if it already has one."""
        df = df if "bucket" in df.columns else self.with_bucket(df)
        return self.store.replace_partitions(
            self.name, df.hint("rebalance", "bucket"), "bucket", batch, buckets
        )

    def merge(
        self, updates: DataFrame, combine: Callable[[DataFrame], DataFrame], batch: str
    ) -> set[int]:
        """Merge materialized ``updates`` into the existing rows using ``combine``, and return the affected buckets."""
        buckets = self.buckets_of(updates)
        self.replace(buckets, combine(self.read(buckets).unionByName(updates)), batch)
        return buckets


def create_result_and_state_tables(
    store: StudyStore, schemas: Mapping[str, str]
) -> None:
    """Create a result table and its state tables from a mapping of table name to DDL schema, result table first.

    Dropping the result table resets its stream, so stale state from the previous stream is dropped too.
    """
    result_table, *state_tables = schemas
    if store.exists(result_table):
        if missing := [
            state_table for state_table in state_tables if not store.exists(state_table)
        ]:
            raise ValueError(
                f"{result_table} cannot be kept current without {missing}; drop it to start over"
            )
        return
    for table in (*state_tables, result_table):
        if store.exists(table):
            store.drop(table)
        store.create(table, StructType.fromDDL(schemas[table]))

"""Spark session settings and the shared scratch space."""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8

_TEMP_VIEW_LOCK = threading.RLock()

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # One account can hold a large share of all rows. Split skewed join partitions even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this type has column statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A megabyte of compressed events takes seconds to process, so even a small batch is worth splitting across cores.
    "spark.sql.files.openCostInBytes": "512k",
    # Ingest generates a few hundred classes, which a stream would otherwise recompile for every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column operation triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Job results do not depend on these settings."""
    builder = SparkSession.builder.appName("sensemill").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors, and set it as the checkpoint directory if none is set.

    On a cluster, configure it with ``spark.checkpoint.dir``. Only local mode falls back to a temporary directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="sensemill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared scratch directory, so that it survives executor loss."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def materialize_lookup(df: DataFrame, max_broadcast_rows: int = 200_000) -> DataFrame:
    """Materialize a narrow lookup table and add a broadcast hint if it has at most ``max_broadcast_rows`` rows."""
    lookup_df = materialize(df)
    return (
        lookup_df.hint("broadcast")
        if lookup_df.count() <= max_broadcast_rows
        else lookup_df
    )


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one independent Spark job per item in a thread pool, so that small tables do not wait for large ones."""
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def temporary_views(
    spark: SparkSession, views: Mapping[str, DataFrame]
) -> Iterator[None]:
    """Register temp views for a block, holding a lock throughout, and restore any shadowed views on exit."""
    catalog = spark.catalog
    with _TEMP_VIEW_LOCK:
        shadowed_names = [
            name
            for name in views
            if catalog.tableExists(name) and catalog.getTable(name).isTemporary
        ]
        previous_views = {name: spark.table(name) for name in shadowed_names}
        try:
            for name, df in views.items():
                df.createOrReplaceTempView(name)
            yield
        finally:
            for name in views:
                catalog.dropTempView(name)
            for name, df in previous_views.items():
                df.createTempView(name)

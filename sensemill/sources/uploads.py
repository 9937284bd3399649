"""List and read the SQLite files uploaded by phones, running the I/O on the executors.

Spark's ``binaryFile`` source is not used. It keeps the whole listing in one process, skips zero-byte files and some
file names, and would fetch every file before a join could filter out those already ingested. As a streaming source it
also never revisits a path, although an unreadable file may just be an upload that was still in progress.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sensemill.functions.expressions import columns, literal, to_named_columns
from sensemill.functions.identifiers import upload_platform
from sensemill.sources import task_files, upload_stream, upload_tasks
from sensemill.sources.filesystem import Folder, escape_glob_path

for task_module in (task_files, upload_stream, upload_tasks):
    cloudpickle.register_pickle_by_value(task_module)

PHONE_FOLDER = "phone"

# Upload paths, as a DataFrame with an ``upload`` column or, for small sets, an iterable of strings.
Uploads = DataFrame | Iterable[str]

_LISTING_SCHEMA = "path string, is_folder boolean, size bigint, arrived_at timestamp"
_EVENTS_SCHEMA = "event_time double, event_id int, event_data binary, device_id binary, user_id binary, row_no bigint, status string"
_BYTES_PER_TASK = 128 << 20
_FILE_OPEN_COST_BYTES = 32 << 10
_BITMAP_WORDS = 1 << 21


def list_files(spark: SparkSession, raw_folder: str) -> DataFrame:
    """List the files under ``<raw_folder>/phone`` without opening them, distributing account folders across tasks.

    Returns:
        ``upload`` (the path starting at ``phone/``, which identifies the file), ``arrived_at``, ``path`` and ``size``.
    """
    root = Folder(spark, raw_folder)
    phone_folder = spark.range(1, numPartitions=1).selectExpr(
        f"{literal(root / PHONE_FOLDER)} AS path", "true AS is_folder"
    )
    account_folders = phone_folder.mapInArrow(
        partial(upload_tasks.expand_folders, recursive=False), _LISTING_SCHEMA
    )
    return (
        account_folders.repartition(spark.sparkContext.defaultParallelism, "path")
        .mapInArrow(
            partial(upload_tasks.expand_folders, recursive=True), _LISTING_SCHEMA
        )
        .filter("NOT is_folder")
        .selectExpr(*_build_listing_exprs(root))
    )


def stream_files(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Stream the upload folder's listing. Each micro-batch is a full snapshot, as returned by :func:`list_files`."""
    root = Folder(spark, raw_folder)
    spark.dataSource.register(upload_stream.UploadFolderDataSource)
    reader = spark.readStream.format(
        upload_stream.UploadFolderDataSource.name()
    ).schema(_LISTING_SCHEMA)
    listings = reader.options(
        folder=root / PHONE_FOLDER, tasks=spark.sparkContext.defaultParallelism
    ).load()
    return listings.filter("NOT is_folder").selectExpr(*_build_listing_exprs(root))


def _build_listing_exprs(root: Folder) -> list[str]:
    """Build the listing's select expressions. ``upload`` is a relative path, so it is stable if the raw folder moves."""
    return [
        f"substr(path, {len(root.path) + 2}) AS upload",
        "arrived_at",
        "path",
        "size",
    ]


def read_upload_list(spark: SparkSession, path: str) -> DataFrame:
    """Read upload paths from a text file, one per line, stripping any prefix before ``phone/``."""
    return spark.read.text(escape_glob_path(path)).selectExpr(
        f"regexp_replace(value, '^.*/(?={PHONE_FOLDER}/)', '') AS upload"
    )


def filter_uploads(files: DataFrame) -> DataFrame:
    """Keep only upload files and add their ``platform``. Backups, journals and other unrelated files are excluded."""
    return files.withColumns(columns(platform=upload_platform("upload"))).filter(
        "platform IS NOT NULL"
    )


def pending(files: DataFrame, processed: Uploads) -> DataFrame:
    """Return the uploads whose exact path is not in ``processed``, dropping ``file_bytes`` if present."""
    if not isinstance(processed, DataFrame):
        processed = files.sparkSession.createDataFrame(
            [(path,) for path in processed], "upload string"
        )
    return (
        filter_uploads(files)
        .drop("file_bytes")
        .join(processed.select("upload"), "upload", "left_anti")
    )


def join_selected_uploads(
    df: DataFrame, selected: DataFrame, most_broadcast: int = 200_000
) -> DataFrame:
    """Join large rows, such as files with their content, to a materialized selection of distinct uploads.

    Avoids shuffling the rows of unselected uploads. A selection of up to ``most_broadcast`` rows is broadcast. For a
    larger one, a fixed-size bitmap of its hashes is broadcast as a prefilter, and the join removes the false positives.
    """
    if selected.count() <= most_broadcast:
        return df.join(selected.hint("broadcast"), "upload")
    word = f"pmod(xxhash64(upload), {_BITMAP_WORDS})"
    bit = "pmod(hash(upload), 64)"
    bitmap = (
        selected.groupBy(*to_named_columns(word=word))
        .agg(*to_named_columns(bits=f"bit_or(shiftleft(1L, {bit}))"))
        .hint("broadcast")
    )
    return df.join(
        bitmap, F.expr(f"word = {word} AND getbit(bits, {bit}) = 1"), "left_semi"
    ).join(selected, "upload")


def repartition_by_size(listing: DataFrame) -> DataFrame:
    """Repartition a listing based on the total bytes to read. Materialize it first so that retries see the same files."""
    total_cost = (
        listing.selectExpr(f"sum(size + {_FILE_OPEN_COST_BYTES})").first()[0] or 0
    )
    num_partitions = max(
        listing.sparkSession.sparkContext.defaultParallelism,
        total_cost // _BYTES_PER_TASK,
    )
    return listing.repartition(num_partitions, "upload")


def read_uploads(files: DataFrame) -> DataFrame:
    """Read the events table of every upload. Bad files are reported in ``status`` and never fail the job.

    Args:
        files: ``upload`` and either the content as ``file_bytes``, or a ``path`` from :func:`repartition_by_size`.
            Additional columns are passed through to each of the file's rows.

    Returns:
        One row per event, numbered from 1 in ``row_no``, with the status ``read``. A file without events has one
        row numbered 0 with the status ``empty``, ``no_events_table`` or ``unreadable``.
    """
    uploads = filter_uploads(files)
    passthrough_fields = [
        field
        for field in uploads.schema
        if field.name not in ("file_bytes", "path", "size")
    ]
    events = uploads.mapInArrow(
        partial(
            upload_tasks.read_files,
            carried=[field.name for field in passthrough_fields],
        ),
        StructType([*passthrough_fields, *StructType.fromDDL(_EVENTS_SCHEMA)]),
    )
    id_exprs = {
        name: f"try_validate_utf8(string({name}))" for name in ("device_id", "user_id")
    }
    return events.withColumns(columns(**id_exprs))

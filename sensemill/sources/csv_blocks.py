"""A parallel, shuffle-free reader for multiline CSV.

Spark reads a multiline CSV file in a single task, because a line break only ends a record outside quotes. This reader
probes each block for both starting states (inside and outside quotes), propagates the quote state from the start of
the file, and splits at record boundaries. All files use the same parser, regardless of size or number of part files.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from sensemill.sources import csv_tasks, task_files
from sensemill.sources.csv_tasks import FileSplit, probe_block, read_header, read_split
from sensemill.sources.filesystem import Folder
from sensemill.sources.task_files import FileSystemResolver

cloudpickle.register_pickle_by_value(csv_tasks)
cloudpickle.register_pickle_by_value(task_files)

_CHUNK_BYTES = 16 << 20
_COMPRESSED_SUFFIXES = (".gz", ".bz2", ".lz4", ".zst")
_SPLIT_SCHEMA = "path string, start long, stop long"
_PROBE_SCHEMA = "first_record long, ends_open boolean, first_record_if_open long, ends_open_if_open boolean"


def read_csv(
    spark: SparkSession, path: str, keep_empty_text: bool = False
) -> DataFrame:
    """Read a UTF-8 file, or a folder of part files with the same header, as string columns with lower-case names.

    Row order is preserved and blank lines are skipped. A record whose field count differs from the header's fails the
    job. Empty fields are read as null; with ``keep_empty_text``, quoted empty fields remain empty strings.
    """
    fs_resolver = FileSystemResolver()
    block_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    file_sizes = _list_file_sizes(Folder(spark, path), fs_resolver)
    if not (
        header := next(
            filter(None, (read_header(fs_resolver, file) for file in file_sizes)), None
        )
    ):
        raise ValueError(f"{path} has no header")
    split_offsets = _find_split_offsets(
        spark,
        {
            file: size
            for file, size in file_sizes.items()
            if not file.endswith(_COMPRESSED_SUFFIXES)
        },
        block_bytes,
    )
    splits = [
        FileSplit(file, *bounds)
        for file in file_sizes
        for bounds in pairwise(split_offsets.get(file, [0, None]))
    ]
    max_tasks = max(
        spark.sparkContext.defaultParallelism, sum(file_sizes.values()) // block_bytes
    )

    def read_batches(
        fs_resolver: FileSystemResolver, split: FileSplit
    ) -> Iterator[pa.RecordBatch]:
        return read_split(
            fs_resolver, split, header, keep_empty_text, min(block_bytes, _CHUNK_BYTES)
        )

    df = _map_splits(
        spark,
        splits,
        read_batches,
        ", ".join(f"`{i}` string" for i in range(len(header))),
        max_tasks,
    )
    # Disambiguate empty or duplicate column names by appending the column index.
    column_names = (
        name if name and header.count(name) == 1 else f"{name or '_c'}{i}"
        for i, name in enumerate(header)
    )
    return df.toDF(*column_names)


def _list_file_sizes(
    location: Folder, fs_resolver: FileSystemResolver
) -> dict[str, int]:
    if not location.exists():
        raise ValueError(f"{location.path} does not exist")
    if not location.has_folder():
        return {location.path: location.size()}
    entries = fs_resolver.entries(location.path)
    return dict(
        sorted(
            (path, info.size)
            for path, info in entries
            if info.is_file and info.base_name[0] not in "._"
        )
    )


def _find_split_offsets(
    spark: SparkSession, file_sizes: dict[str, int], block_bytes: int
) -> dict[str, list[int]]:
    """Return record-aligned offsets, from 0 to the file size, for each multi-block file. Collects one row per block."""
    blocks = [
        FileSplit(file, start, min(start + block_bytes, size))
        for file, size in file_sizes.items()
        if size > block_bytes
        for start in range(0, size, block_bytes)
    ]

    def probe(
        fs_resolver: FileSystemResolver, block: FileSplit
    ) -> Iterator[pa.RecordBatch]:
        result = probe_block(fs_resolver, block)
        yield pa.RecordBatch.from_pylist(
            [result], pa.schema(zip(result, [pa.int64(), pa.bool_()] * 2))
        )

    probe_results = (
        _map_splits(spark, blocks, probe, _PROBE_SCHEMA, len(blocks)).collect()
        if blocks
        else []
    )
    split_offsets = {}
    for file, file_results in groupby(
        zip(blocks, probe_results), key=lambda pair: pair[0].path
    ):
        offsets, in_quotes = {file_sizes[file]}, False
        for _, result in file_results:
            first_record, in_quotes = result[2:] if in_quotes else result[:2]
            offsets.add(first_record or 0)
        split_offsets[file] = sorted(offsets)
    return split_offsets


def _map_splits(
    spark: SparkSession,
    splits: Sequence[FileSplit],
    read_fn: Callable[[FileSystemResolver, FileSplit], Iterator[pa.RecordBatch]],
    output_schema: str,
    max_tasks: int,
) -> DataFrame:
    """Apply ``read_fn`` to each split, preserving order and using at most ``max_tasks`` tasks.

    The splits are listed in an RDD and never shuffled, so Spark has no size statistics for them. Otherwise it would
    estimate the output size from the small split list, and broadcast entire files through the driver in joins.
    """

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs_resolver = FileSystemResolver()
        for split in (split for batch in batches for split in batch.to_pylist()):
            yield from read_fn(fs_resolver, FileSplit(**split))

    splits_rdd = spark.sparkContext.parallelize(
        list(map(tuple, splits)), min(max_tasks, len(splits))
    )
    return spark.createDataFrame(splits_rdd, _SPLIT_SCHEMA).mapInArrow(
        read_partition, output_schema
    )

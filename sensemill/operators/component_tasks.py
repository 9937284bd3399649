"""Partition-local NumPy step of :mod:`sensemill.operators.components`.

This module is pickled by value and shipped to the executors, so it must not import anything else from the package.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def collapse(
    batches: Iterable[pa.RecordBatch], chunk_edges: int
) -> Iterator[pa.RecordBatch]:
    """Reduce each chunk of edges to star graphs with the same connectivity. The chunk size bounds memory use."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        for offset in range(0, batch.num_rows, chunk_edges):
            buffer.append(batch.slice(offset, chunk_edges))
            if sum(part.num_rows for part in buffer) >= chunk_edges:
                yield _build_star_edges(pa.concat_batches(buffer))
                buffer = []
    if buffer:
        yield _build_star_edges(pa.concat_batches(buffer))


def _build_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    nodes = pc.unique(pa.concat_arrays(edges.columns)).sort()
    src, dst = (pc.index_in(endpoints, nodes).to_numpy() for endpoints in edges.columns)
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        src_root, dst_root = root[src], root[dst]
        np.minimum.at(
            root, np.maximum(src_root, dst_root), np.minimum(src_root, dst_root)
        )
        while (root != root[root]).any():
            root = root[root]
    leaves = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.record_batch(
        [nodes.take(leaves), nodes.take(root[leaves])], names=["high", "low"]
    )

"""Exact top-k inner product search of one query block against one vector shard, within a single task.

This follows Teflioudi, Gemulla and Mykytiuk, "LEMP: Fast Retrieval of Large Entries in a Matrix Product" (2015).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LOWEST_SCORE, HIGHEST_SCORE = -(2**63), 2**63 - 1
BUCKET_ROWS = 256
FOCUS_COORDINATES = 5
# Below this local cosine threshold, a coordinate's feasible range is too wide for pruning to pay off.
COORDINATE_PRUNING_FROM = 0.9
# Bounds are computed in floating point and widened by this tolerance, so rounding never prunes a true result.
_SLACK = 1e-6
_STRIP_ROWS = 64
_PAIRS_AT_ONCE = 4096

# Search results as (query row indices, vector ids, scores).
Found = tuple[np.ndarray, np.ndarray, np.ndarray]


class Vectors(NamedTuple):
    """Integer vectors with their ids and L2 norms."""

    ids: np.ndarray
    values: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, dim: int) -> Vectors:
        """Build from the ``vec_id``, ``embedding`` and ``length`` columns, zero-padding the vectors to ``dim``."""
        sizes = pc.list_value_length(table["embedding"]).to_numpy()
        values = np.zeros((len(table), dim), np.int64)
        values[np.arange(dim) < sizes[:, None]] = pc.list_flatten(
            table["embedding"]
        ).to_numpy()
        return cls(table["vec_id"].to_numpy(), values, table["length"].to_numpy())

    def take(self, rows: np.ndarray | slice) -> Vectors:
        """Return the vectors at the given rows."""
        return Vectors(*(field[rows] for field in self))


def search_shard(
    query_block: pa.Table, shard: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    """Return each query's top ``k`` vectors in the shard that score at least the query's ``floor``."""
    dims = (
        pc.max(pc.list_value_length(table["embedding"])).as_py() or 1
        for table in (query_block, shard)
    )
    dim = max(dims)
    queries = Vectors.of(query_block, dim)
    vectors = Vectors.of(shard.sort_by([("length", "descending")]), dim)
    min_scores = query_block["floor"].fill_null(LOWEST_SCORE).to_numpy().copy()
    top_k: Found = (np.empty(0, np.int64),) * 3
    for start in range(0, len(shard), BUCKET_ROWS):
        matches = _search_bucket(
            queries, min_scores, vectors.take(slice(start, start + BUCKET_ROWS))
        )
        rows, ids, scores = map(np.concatenate, zip(top_k, *matches))
        eligible = np.flatnonzero((ids != queries.ids[rows]) | (not skip_own_id))
        order = eligible[np.lexsort((ids[eligible], ~scores[eligible], rows[eligible]))]
        ranks = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
        top_indices = order[ranks < k]
        kth_indices = order[ranks == k - 1]
        top_k = rows[top_indices], ids[top_indices], scores[top_indices]
        min_scores[rows[kth_indices]] = scores[kth_indices]
    return pa.table(
        {"query_id": queries.ids[top_k[0]], "vec_id": top_k[1], "score": top_k[2]}
    )


def _search_bucket(
    queries: Vectors, min_scores: np.ndarray, bucket: Vectors
) -> Iterator[Found]:
    """Search a bucket, using each query's local cosine threshold to skip it or choose a pruning strategy."""
    with np.errstate(divide="ignore", invalid="ignore"):
        min_norms = np.where(
            min_scores > 0, min_scores / queries.lengths * (1 - _SLACK), 0
        )
        min_cosines = np.where(min_scores > 0, min_norms / bucket.lengths[0], -1)
    use_coordinates = min_cosines >= COORDINATE_PRUNING_FROM
    can_match = min_cosines <= 1
    by_length = _prune_by_length(
        queries, np.flatnonzero(~use_coordinates), min_norms, bucket
    )
    by_coordinate = _prune_by_coordinate(
        queries, np.flatnonzero(use_coordinates & can_match), min_cosines, bucket
    )
    for candidates in (by_length, by_coordinate):
        for rows, ids, scores in candidates:
            meets_threshold = scores >= min_scores[rows]
            yield tuple(
                array[meets_threshold]
                for array in np.broadcast_arrays(rows, ids, scores)
            )


def _prune_by_length(
    queries: Vectors, rows: np.ndarray, min_norms: np.ndarray, bucket: Vectors
) -> Iterator[Found]:
    """Score the bucket in chunks of descending norm, dropping each query once the norms fall below its minimum."""
    for start in range(0, len(bucket.ids), _STRIP_ROWS):
        chunk = bucket.take(slice(start, start + _STRIP_ROWS))
        rows = rows[min_norms[rows] <= chunk.lengths[0]]
        left, right = _to_exact_operands(queries.take(rows), chunk)
        yield rows[:, None], chunk.ids, _as_scores(left @ right.T)


def _prune_by_coordinate(
    queries: Vectors, rows: np.ndarray, min_cosines: np.ndarray, bucket: Vectors
) -> Iterator[Found]:
    """Score the pairs that pass an angle bound on the query's largest coordinates by magnitude.

    If a vector is within a given angle of the query, their angles to any axis differ by at most that angle.
    """
    unit_queries = queries.values[rows] / queries.lengths[rows, None]
    vector_angles = np.arccos(
        np.clip(bucket.values / np.maximum(bucket.lengths, 1)[:, None], -1, 1)
    ).T
    max_angles = np.arccos(min_cosines[rows, None]) + _SLACK
    is_feasible = np.ones((len(rows), len(bucket.ids)), bool)
    for axes in np.argsort(-np.abs(unit_queries), axis=1)[:, :FOCUS_COORDINATES].T:
        query_angles = np.arccos(
            np.clip(np.take_along_axis(unit_queries, axes[:, None], axis=1), -1, 1)
        )
        is_feasible &= np.abs(vector_angles[axes] - query_angles) <= max_angles
    pairs = np.argwhere(is_feasible)
    for start in range(0, len(pairs), _PAIRS_AT_ONCE):
        query_indices, vector_indices = pairs[start : start + _PAIRS_AT_ONCE].T
        left, right = _to_exact_operands(
            queries.take(rows[query_indices]), bucket.take(vector_indices)
        )
        yield rows[query_indices], bucket.ids[vector_indices], _as_scores(
            (left * right).sum(axis=1)
        )


def _to_exact_operands(left: Vectors, right: Vectors) -> tuple[np.ndarray, np.ndarray]:
    """Cast to float64 if it represents every partial sum exactly, otherwise to arbitrary-precision integers."""
    dtype = (
        np.float64
        if left.lengths.max(initial=0) * right.lengths.max(initial=0) < 2.0**52
        else object
    )
    return left.values.astype(dtype), right.values.astype(dtype)


def _as_scores(products: np.ndarray) -> np.ndarray:
    return np.clip(products, LOWEST_SCORE, HIGHEST_SCORE).astype(np.int64)

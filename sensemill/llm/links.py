"""Verify near-duplicate candidates in tiles, without loading a whole group into memory or shuffling candidate pairs.

Each candidate group is split into bounded-size chunks called packs. A tile pairs two packs, or a pack with itself.
A task compares each tile as a matrix and emits only a spanning forest of the links it finds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sensemill.llm.tables import materialize_for_merge_join, stored
from sensemill.operators.component_tasks import collapse
from sensemill.operators.components import connected_components

# Takes the values of two packs and returns a boolean matrix marking the linked pairs.
Comparison = Callable[[pa.Array, pa.Array], np.ndarray]

_MAX_BATCH_LINKS = 250_000


def find_verified_links(
    packs: DataFrame, tiles: DataFrame, compare: Comparison
) -> DataFrame:
    """Return a reduced edge list with the same connected components as the links found in the tiles.

    Args:
        packs: A ``pack`` id and its ``members``, each with a long ``node`` and a ``value``.
        tiles: Pairs of pack ids, in columns ``one`` and ``other``.
        compare: Function that determines which pairs are linked.
    """
    for side in ("one", "other"):
        tiles = tiles.join(
            packs.selectExpr(f"pack AS {side}", f"members AS {side}_members"), side
        )
    members = tiles.select("one_members", "other_members")
    return stored(
        members.mapInArrow(
            partial(_iter_spanning_links, compare=compare), "high long, low long"
        ),
        "links",
    )


def with_connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add a ``component`` column: the smallest node id connected to each ``node``, or its own id if it is isolated."""
    # There are few links relative to the input texts. Coalescing lets tasks collapse far more before the first step.
    coalesced_links = links.coalesce(links.count() // _MAX_BATCH_LINKS + 1)
    labelled = nodes.join(
        materialize_for_merge_join(connected_components(coalesced_links), "components"),
        "node",
        "left",
    )
    return labelled.selectExpr(
        "* EXCEPT (component)", "coalesce(component, node) AS component"
    )


def _iter_spanning_links(
    batches: Iterable[pa.RecordBatch], compare: Comparison
) -> Iterator[pa.RecordBatch]:
    return collapse(_iter_links(batches, compare), _MAX_BATCH_LINKS)


def _iter_links(
    batches: Iterable[pa.RecordBatch], compare: Comparison
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edge_buffer, n_buffered = [], 0
        for row_number, (left, right) in enumerate(zip(*batch.columns), start=1):
            (left_nodes, left_values), (right_nodes, right_values) = (
                left.values.flatten(),
                right.values.flatten(),
            )
            left_indices, right_indices = _sparsify_links(
                compare(left_values, right_values)
            )
            edge_buffer.append(
                (
                    left_nodes.to_numpy()[left_indices],
                    right_nodes.to_numpy()[right_indices],
                )
            )
            n_buffered += len(left_indices)
            if n_buffered >= _MAX_BATCH_LINKS or row_number == len(batch):
                yield pa.record_batch(
                    [np.concatenate(endpoints) for endpoints in zip(*edge_buffer)],
                    ["one", "other"],
                )
                edge_buffer, n_buffered = [], 0


def _sparsify_links(is_linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return row and column indices of an edge set with the same connectivity, but far fewer edges for dense input.

    Each node keeps the edge to its first neighbour. Other edges are redirected to their endpoints' first neighbours.
    """
    rows, cols = np.nonzero(is_linked)
    if len(rows) <= sum(is_linked.shape):
        return rows, cols
    first_cols = is_linked.argmax(axis=1)[rows]
    first_rows = is_linked.argmax(axis=0)[cols]
    edges = np.zeros_like(is_linked)
    edges[rows, first_cols] = edges[first_rows, cols] = edges[
        first_rows, first_cols
    ] = True
    return np.nonzero(edges)

"""Connected components for graphs of any size and diameter.

Each task first collapses the edges in its own partition. The partial components are then merged by alternating
large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). These steps
never increase the edge count, and a path of n nodes converges in about log n of them.
"""

from __future__ import annotations

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame

from sensemill.functions.expressions import identifier, to_named_columns
from sensemill.operators import component_tasks
from sensemill.operators.combine import join_lookup
from sensemill.session import materialize

cloudpickle.register_pickle_by_value(component_tasks)


def connected_components(edges: DataFrame, chunk_edges: int = 500_000) -> DataFrame:
    """Map each ``node`` to the smallest node in its ``component``. The smallest node itself gets no row.

    Args:
        edges: Two string or numeric columns. Co-locating adjacent edges in a partition reduces the iteration count.
        chunk_edges: Chunk size, in edges, for the partition-local collapse.
    """
    endpoint_cols = ", ".join(map(identifier, edges.columns))
    links = edges.selectExpr(
        f"greatest({endpoint_cols}) AS high", f"least({endpoint_cols}) AS low"
    )
    links = materialize(
        links.mapInArrow(
            partial(component_tasks.collapse, chunk_edges=chunk_edges), links.schema
        )
    )
    while not _has_converged(links):
        links = materialize(_small_star(_large_star(links)))
    return links.toDF("node", "component")


def _join_min_neighbour(edges: DataFrame, endpoint_col: str, how: str) -> DataFrame:
    min_neighbours = edges.groupBy(*to_named_columns(node="high")).agg(
        *to_named_columns(lowest="min(low)")
    )
    return join_lookup(
        edges.selectExpr("*", f"{endpoint_col} AS node"), min_neighbours, ["node"], how
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return (
        _join_min_neighbour(edges, "low", "left")
        .selectExpr("high", "coalesce(lowest, low) AS low")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    joined = _join_min_neighbour(edges, "high", "inner")
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether all components are stars, i.e. every node that points to a smaller node has no other edge."""
    return (
        edges.selectExpr("high", "explode(array(high, low)) AS node")
        .groupBy("node")
        .agg(*to_named_columns(is_inner="bool_or(node = high) AND count(*) > 1"))
        .filter("is_inner")
        .isEmpty()
    )

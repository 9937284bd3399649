"""Union and join helpers shared by the other operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("Nothing to stack")
    if len(dfs) == 1:
        return dfs[0]
    middle = len(dfs) // 2
    return union_by_name(dfs[:middle]).unionByName(
        union_by_name(dfs[middle:]), allowMissingColumns=True
    )


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large, possibly skewed DataFrame to a lookup table with few rows per key.

    Spark broadcasts the lookup only if its measured size is small. Otherwise adaptive query execution splits skewed
    partitions across tasks, but only if both sides come directly from a shuffle. That does not hold for a lookup that
    was just grouped by the join key, so it is rebalanced first.
    """
    return df.join(lookup_df.hint("rebalance"), list(join_keys), how)

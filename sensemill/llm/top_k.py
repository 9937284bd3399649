"""Exact top-k inner product search over vectors partitioned by norm.

Vectors are sorted by norm and split into equal-sized shards, and queries into blocks. Each task holds one block and
one shard regardless of how many vectors are identical, and neither side is broadcast. The highest-norm shard is
searched first to give each query a score threshold, which is then used to prune or skip the remaining shards.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensemill.llm.norm_buckets import search_shard
from sensemill.llm.tables import numbered, deduplicate_by_id, stored


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)`` as a long. Non-finite components become null."""
    return F.transform(
        vector,
        lambda x: F.when(F.abs(x) < float("inf"), F.floor(x.cast("double") * scale)),
    )


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    skip_own_id: bool = True,
    block_rows: int = 4096,
    shard_rows: int = 4096,
) -> DataFrame:
    """Return the ``k`` vectors with the highest inner product for each query, or all vectors if there are fewer.

    Ties are broken by ascending id. Rows with a null id, vector or component are dropped, and duplicate ids are
    resolved by keeping the greatest vector. Vectors with fewer dimensions, including empty ones, are zero-padded.
    Inner products that overflow a long are clamped to its range.

    Args:
        queries: Query vectors with a ``vec_id`` and an integer ``embedding``; see :func:`quantize`.
        vectors: Candidate vectors with the same schema.
        k: Number of results per query.
        skip_own_id: Whether to exclude the candidate that has the same id as the query.
        block_rows: Maximum number of queries per task.
        shard_rows: Maximum number of candidates per task.

    Returns:
        A DataFrame with ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, n_blocks = _partition_by_norm(queries, "block", block_rows)
    vectors, _ = _partition_by_norm(vectors, "shard", shard_rows)

    def search_cogroup(block: pa.Table, shard: pa.Table) -> pa.Table:
        return search_shard(block, shard, k, skip_own_id)

    def search_shard_range(
        queries_with_threshold: DataFrame, first_shard: int, last_shard: int
    ) -> DataFrame:
        replicated_queries = queries_with_threshold.withColumn(
            "shard", _explode_range(first_shard, last_shard)
        )
        shards = vectors.filter(F.col("shard").between(first_shard, last_shard))
        replicated_vectors = shards.withColumn("block", _explode_range(0, n_blocks - 1))
        cogrouped = replicated_queries.groupBy("block", "shard").cogroup(
            replicated_vectors.groupBy("block", "shard")
        )
        return cogrouped.applyInArrow(
            search_cogroup, "query_id long, vec_id long, score long"
        )

    matches = stored(
        search_shard_range(queries.withColumn("floor", F.lit(None).cast("long")), 0, 0),
        "first-results",
    )
    thresholds = (
        matches.groupBy("query_id")
        .agg(F.when(F.count("*") == k, F.min("score")))
        .toDF("vec_id", "floor")
    )
    queries_with_threshold = stored(
        queries.join(thresholds, "vec_id", "left"), "floors"
    )
    if last_shard := _find_last_candidate_shard(queries_with_threshold, vectors):
        matches = matches.unionByName(
            search_shard_range(queries_with_threshold, 1, last_shard)
        )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _partition_by_norm(
    df: DataFrame, partition_col: str, max_rows: int
) -> tuple[DataFrame, int]:
    """Assign valid vectors to equal-sized partitions by descending norm, and return them with the partition count."""
    valid_df = df.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<long>) AS embedding"
    )
    valid_df = deduplicate_by_id(
        valid_df.filter("NOT exists(embedding, x -> x IS NULL)"), "vec_id", "embedding"
    )
    with_norm = valid_df.withColumn(
        "length",
        F.expr("sqrt(aggregate(embedding, 0D, (sum, x) -> sum + double(x) * x))"),
    )
    sorted_df, n_rows = numbered(with_norm, F.desc("length"), "vec_id")
    n_partitions = max(1, -(-n_rows // max_rows))
    return (
        sorted_df.withColumn(
            partition_col,
            F.expr(f"int(position div {max(1, -(-n_rows // n_partitions))})"),
        ).drop("position"),
        n_partitions,
    )


def _find_last_candidate_shard(
    queries_with_threshold: DataFrame, vectors: DataFrame
) -> int | None:
    """Return the last shard containing a vector whose norm is large enough to reach any query's score threshold."""
    min_norm = queries_with_threshold.agg(
        F.expr("min(if(floor > 0, floor / length * 0.999999, 0))")
    ).first()[0]
    return vectors.filter(F.col("length") >= min_norm).agg(F.max("shard")).first()[0]


def _explode_range(first: int, last: int) -> Column:
    return F.explode(F.sequence(F.lit(first), F.lit(last)))

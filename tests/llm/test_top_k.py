from __future__ import annotations

import math
from operator import mul

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sensemill.llm import norm_buckets
from sensemill.llm.top_k import quantize, top_inner_products
from tests.support import arrow_to_tuples, collect_sorted_rows


def brute_force_top_k(queries: dict, vectors: dict, k: int) -> list[tuple]:
    rows = []
    for query_id, query in sorted(queries.items()):
        products = {
            vec_id: sum(map(mul, query, vector))
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        top_k = sorted(
            (-max(min(score, 2**63 - 1), -(2**63)), vec_id)
            for vec_id, score in products.items()
        )[:k]
        rows += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, start=1)
        ]
    return rows


def generate_clustered_vectors(count: int, spread: float) -> np.ndarray:
    """Generate vectors clustered around a few directions, scaled by a log-normal factor with sigma `spread`."""
    rng = np.random.default_rng(4)
    directions = rng.normal(size=(12, 8))[
        rng.integers(12, size=count)
    ] + 0.1 * rng.normal(size=(count, 8))
    return directions * rng.lognormal(sigma=spread, size=(count, 1))


@pytest.mark.parametrize("spread", [0, 0.1, 1.5])
def test_pruning_is_exact_and_computes_fewer_inner_products(monkeypatch, spread):
    embeddings = np.floor(256 * generate_clustered_vectors(3000, spread)).astype(int)
    shard = pa.table(
        {
            "vec_id": range(3000),
            "embedding": embeddings.tolist(),
            "length": np.linalg.norm(embeddings, axis=1),
        }
    )
    query_block = shard[:40].append_column("floor", pa.nulls(40, pa.int64()))
    scored_batches = []
    original_as_scores = norm_buckets._as_scores
    monkeypatch.setattr(
        norm_buckets,
        "_as_scores",
        lambda products: scored_batches.append(products)
        or original_as_scores(products),
    )
    actual = arrow_to_tuples(
        norm_buckets.search_shard(query_block, shard, 5, skip_own_id=True)
    )

    vectors = dict(enumerate(embeddings.tolist()))
    assert actual == [
        (row[0], *row[2:])
        for row in brute_force_top_k({n: vectors[n] for n in range(40)}, vectors, 5)
    ]
    num_scored_by_norm, num_scored_by_coordinate = (
        sum(batch.size for batch in scored_batches if batch.ndim == ndim)
        for ndim in (2, 1)
    )
    assert 0 < num_scored_by_norm + num_scored_by_coordinate < 0.7 * 40 * 3000
    # When norms vary widely, entire buckets are pruned, so coordinate-based pruning is not needed.
    assert bool(num_scored_by_coordinate) == (spread < 1)


def test_search_across_blocks_and_shards_handles_ties_and_edge_cases(spark):
    valid_vectors = (
        generate_clustered_vectors(300, 1).tolist()
        + [[0.5] * 8] * 150
        + [[0.0] * 8, [], [-3.0], [1e9] * 9, [2e9] * 3, [-1e12] * 8]
    )
    invalid_vectors = [None, [1.0, None], [math.nan, 1.0], [math.inf], [-math.inf]]
    rows = [
        *enumerate(valid_vectors + invalid_vectors),
        (None, [9.0]),
        (0, valid_vectors[0]),
        (3, None),
    ]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    df = df.withColumns(
        {
            "embedding": quantize(F.col("embedding"), 256),
            "length": F.lit(""),
            "shard": F.lit(""),
        }
    )
    result_df = top_inner_products(
        df.filter("vec_id % 3 = 0 OR vec_id > 445"), df, block_rows=70, shard_rows=100
    )

    vectors = {
        vec_id: [math.floor(256 * x) for x in vector]
        for vec_id, vector in enumerate(valid_vectors)
    }
    assert collect_sorted_rows(result_df) == brute_force_top_k(
        {n: vectors[n] for n in vectors if n % 3 == 0 or n > 445}, vectors, 5
    )


def test_pruning_low_norm_shards_preserves_result(spark):
    vectors = {n: [n, 1] for n in range(40)}
    df = spark.createDataFrame(
        list(vectors.items()), "vec_id long, embedding array<long>"
    )
    assert collect_sorted_rows(
        top_inner_products(df.filter("vec_id > 0"), df, k=3, shard_rows=4)
    ) == brute_force_top_k({n: vectors[n] for n in range(1, 40)}, vectors, 3)


def test_handles_fewer_than_k_candidates(spark):
    df = spark.createDataFrame(
        [(1, [2]), (2, [-3])], "vec_id long, embedding array<long>"
    )
    result_df = top_inner_products(df.filter("vec_id = 1"), df, skip_own_id=False)
    assert collect_sorted_rows(result_df) == [(1, 1, 1, 4), (1, 2, 2, -6)]
    assert (
        top_inner_products(df.limit(0), df).isEmpty()
        and top_inner_products(df, df.limit(0)).isEmpty()
    )

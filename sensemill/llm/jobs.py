"""Jobs that run the corpus operators with production parameters on the full tables in a data directory.

The directory contains ``documents.parquet`` (doc_id, text, lang, source, n_chars), ``embeddings.parquet`` (vec_id,
embedding) and ``benchmark.parquet`` (item_id, text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensemill.llm.decontamination import contamination_report
from sensemill.llm.language_id import train_language_identifier
from sensemill.llm.language_model import train_language_model
from sensemill.llm.licenses import scan_licenses
from sensemill.llm.lines import deduplicate_lines
from sensemill.llm.mixing import assign_round_robin_weights, mix_sources
from sensemill.llm.paragraphs import remove_repeated_passages
from sensemill.llm.simhash import find_simhash_groups
from sensemill.llm.substrings import remove_repeated_substrings
from sensemill.llm.top_k import quantize, top_inner_products
from sensemill.sources.filesystem import escape_glob_path

SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from the data directory."""
    return spark.read.parquet(escape_glob_path(f"{data_dir}/{name}.parquet"))


def hidden_markov_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on 90% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(folds=10)
    scores = train_language_model(docs.filter(~held_out)).score(docs)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of words allocated to each document in a mixture the size of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(
        docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS), budget=1.0, max_epochs=3
    ).allocation()


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 inner-product matches for every 50th embedding among all others, quantized to 1/256."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(F.col("embedding"), 256).alias("embedding")
    )
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and near-duplicate group."""
    groups = find_simhash_groups(
        read_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def paragraph_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove paragraphs, and passages within paragraphs, that duplicate earlier ones."""
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents"), shingle_words=5, threshold=0.8
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses detected in each document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact duplicate substrings of at least 400 bytes and summarize the result per document."""
    return remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), min_bytes=400
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with an identifier trained on 80% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(folds=5)
    predictions = train_language_identifier(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), *predictions.columns[1:]
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items found in each document."""
    return contamination_report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that differ from an earlier line by at most one word."""
    return deduplicate_lines(read_table(spark, data_dir, "documents"))


def _is_held_out(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds == 0

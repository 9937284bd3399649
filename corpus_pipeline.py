"""Build a training mix from raw documents: language identification, deduplication, decontamination and source mixing.

Each stage takes the Spark session, the previous stage's output and the input table directory. Extra columns pass
through, and empty input produces empty output. The first stage filters rows individually. Later stages drop rows with
a null ``doc_id`` and deduplicate on ``doc_id``, keeping the row whose text sorts last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensemill.llm.decontamination import drop_contaminated, add_dedup_variants
from sensemill.llm.jobs import SOURCE_WEIGHTS, read_table
from sensemill.llm.language_id import train_language_identifier
from sensemill.llm.lines import drop_repeated_lines
from sensemill.llm.mixing import assign_round_robin_weights, mix_sources
from sensemill.llm.simhash import drop_near_duplicates
from sensemill.llm.tables import stored


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language identifier on labelled documents; drop those with null text, no letters or no clear language."""
    return train_language_identifier(docs).keep_identified(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines within one word of an earlier line, drop documents left empty, and recompute ``n_chars``."""
    return drop_repeated_lines(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each SimHash cluster. Documents with no words form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark item or its line-deduplicated variant. Null and empty texts are kept."""
    return drop_contaminated(
        docs, add_dedup_variants(read_table(spark, sf_dir, "benchmark"))
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample sources by weight, including the null source. Return one row per sampled document and ``epoch``."""
    return mix_sources(
        docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS)
    ).documents()


PIPELINE_STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs

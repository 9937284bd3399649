from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

import corpus_pipeline
from sensemill.llm.tables import stored
from tests.llm.corpus import documents, generate_text
from tests.support import collect_sorted_rows

BENCHMARK_TEXT = generate_text(random.Random(19), 30)


def write_tables(spark: SparkSession, docs_df: DataFrame, folder: str) -> None:
    docs_df.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(
        [(0, BENCHMARK_TEXT)], "item_id long, text string"
    ).write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    rng = random.Random(20)
    clean_texts = [generate_text(rng, 40) for _ in range(20)] + [
        generate_text(rng, 20_000)
    ]
    unique_line = generate_text(rng, 40)
    rewrapped = "\n".join(
        " ".join(clean_texts[2].split()[start : start + 20]) for start in (0, 20)
    )
    texts = [
        *clean_texts,
        None,
        "",
        "1 + 2",
        clean_texts[0],
        f"{clean_texts[1]} more\n{unique_line}",
        rewrapped,
        f"{generate_text(rng, 40)} {BENCHMARK_TEXT}",
    ]
    langs, sources = (
        rng.choices(choices, k=len(texts))
        for choices in (["en", None], ["a", "b", None])
    )
    docs_df = documents(spark, texts, langs, sources)
    write_tables(spark, docs_df, str(tmp_path))

    remaining_ids = {None, *range(len(texts))}
    dropped_by_stage = []
    *filter_stages, (_, mix_stage) = corpus_pipeline.PIPELINE_STAGES
    for name, stage in filter_stages:
        filtered_df = stored(stage(spark, docs_df, str(tmp_path)), name)
        assert filtered_df.dtypes == docs_df.dtypes
        dropped_by_stage.append(
            remaining_ids
            - {doc_id for (doc_id,) in collect_sorted_rows(filtered_df, "doc_id")}
        )
        docs_df = filtered_df
        remaining_ids = remaining_ids - dropped_by_stage[-1]
    assert dropped_by_stage == [{21, 22, 23}, {None, 24}, {26}, {27}]
    expected = [
        (doc_id, text, len(text))
        for doc_id, text in [*enumerate(clean_texts), (25, unique_line)]
    ]
    assert collect_sorted_rows(docs_df, "doc_id", "text", "n_chars") == expected

    mixed_rows = collect_sorted_rows(
        mix_stage(spark, docs_df, str(tmp_path)), "doc_id", "epoch"
    )
    assert {doc_id for doc_id, _ in mixed_rows} <= remaining_ids and {
        epoch for _, epoch in mixed_rows
    } == {1, 2, 3}
    assert (
        collect_sorted_rows(
            corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "epoch"
        )
        == mixed_rows
    )


def test_empty_corpus(spark, tmp_path):
    write_tables(spark, documents(spark, []), str(tmp_path))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()

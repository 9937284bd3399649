"""Mix sources to target weights using weighted sampling without replacement.

Each source is first repeated for as many full epochs as its target allows. The remainder is sampled following
Efraimidis and Spirakis ("Weighted Random Sampling with a Reservoir", 2006): each document gets an exponential key
divided by its quality, and documents are selected in key order until their cumulative size reaches the remainder.

To avoid sorting a whole source in one task, keys are bucketed into narrow strata. A running total identifies the
stratum where the budget runs out, and only its documents are sorted. This yields one cutoff per source, so the texts
do not need to be shuffled for sampling.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensemill.llm.tables import WORD_PATTERN, numbered, deduplicate_by_id, stored

# The log-key density is at most 1/e, so a stratum holds under 0.04% of a source regardless of the quality scores.
STRATA_PER_UNIT = 1024
LEAST_QUALITY, GREATEST_QUALITY = 1e-9, 1e9


@dataclass(frozen=True)
class Mixture:
    """Sampling plan that determines the number of copies of each document; see :func:`mix_sources`."""

    keyed_docs: DataFrame
    sizes: DataFrame
    cuts: DataFrame

    def allocation(self) -> DataFrame:
        """Return each document's ``size`` in words, ``source_size``, source ``target`` and sampled words, ``taken``."""
        return self._with_copies(self.sizes).selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * copies AS taken",
            "copies",
            "source",
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus, one row per sampled document and ``epoch``. Overwrites any ``epoch`` column."""
        sampled = self._with_copies(self.keyed_docs).filter("copies > 0")
        exploded = sampled.select(
            "doc", F.explode(F.sequence(F.lit(1), "copies")).alias("epoch")
        )
        return exploded.select(
            F.col("doc").withField("epoch", F.col("epoch")).alias("doc")
        ).select("doc.*")

    def _with_copies(self, rows: DataFrame) -> DataFrame:
        is_sampled = "key < cut_key OR key = cut_key AND (doc_id < cut_id OR doc_id = cut_id AND takes_cut)"
        return _join_by_source(rows, self.cuts).withColumn(
            "copies", F.expr(f"epochs + if({is_sampled}, 1, 0)")
        )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    quality: Column | None = None,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> Mixture:
    """Allocate a word budget across sources and sample documents to fill each allocation.

    Each source is within half a document of its target. Sampling depends only on ids, quality scores and the seed, with
    ties broken by id. A null source is treated as a regular source, and null text has zero words. Rows with a null
    ``doc_id`` are dropped, and for duplicate ids the row with the greatest text is used.

    Args:
        docs: Documents with a ``source`` column.
        weights: The ``weight`` of each ``source``; duplicate entries are summed. Sources with no positive weight or
            no words get no allocation.
        quality: Per-document sampling weight, defaulting to :func:`prose_quality_score`. Null, NaN and
            non-positive values are treated as ``LEAST_QUALITY``.
        budget: Number of words to sample, as a multiple of the total word count.
        max_epochs: Maximum copies of a document. A source's shortfall is redistributed to the others by weight.
        seed: Random seed for sampling.
    """
    quality = prose_quality_score(F.col("text")) if quality is None else quality
    quality = F.least(
        F.greatest(F.nanvl(quality, F.lit(0.0)), F.lit(LEAST_QUALITY)),
        F.lit(GREATEST_QUALITY),
    )
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id").cast("long")), 12)
        + 0.5
    ) / 2.0**52
    log_key = F.log(-F.log(uniform) / quality)
    keyed_docs = deduplicate_by_id(docs).select(
        "doc_id", "source", log_key.alias("key"), F.struct("*").alias("doc")
    )
    word_count = F.coalesce(
        F.regexp_count("doc.text", F.lit(WORD_PATTERN)), F.lit(0)
    ).cast("long")
    sizes = stored(keyed_docs.withColumn("size", word_count).drop("doc"), "sizes")
    targets = _compute_targets(sizes, weights, budget, max_epochs)
    return Mixture(
        keyed_docs,
        sizes,
        stored(_join_by_source(targets, _find_cutoffs(sizes, targets), "left"), "cuts"),
    )


def prose_quality_score(text: Column) -> Column:
    """Return a heuristic quality score from 0 to 1 that drops sharply as the fraction of digits and symbols grows."""
    n_non_prose_chars = F.length(F.regexp_replace(text, r"[a-z .,\p{L}\p{M}\s]+", ""))
    return F.pow(1 - F.try_divide(n_non_prose_chars, F.length(text)), 4)


def assign_round_robin_weights(
    docs: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign the weights in ``weight_cycle`` round-robin to sources in code point order, with nulls last."""
    sources, _ = numbered(
        deduplicate_by_id(docs).select("source").distinct(), F.asc_nulls_last("source")
    )
    weight = F.lit([float(weight) for weight in weight_cycle])[
        (F.col("position") % len(weight_cycle)).cast("int")
    ]
    return sources.select("source", weight.alias("weight"))


def _compute_targets(
    sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``target`` word count, split into full ``epochs`` and a remainder (``rest``)."""
    positive_weights = weights.filter("weight > 0 AND NOT isnan(weight)").groupBy(
        "source"
    )
    weighted_sources = _join_by_source(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
        positive_weights.agg(F.sum("weight").cast("double").alias("weight")),
        "left",
    )
    sources = stored(weighted_sources.fillna({"weight": 0.0}), "sources")
    capacity = F.col("source_size") * max_epochs
    target = F.least(
        capacity.cast("double"),
        F.col("weight") * _solve_words_per_weight(sources, capacity, budget),
    )
    return (
        sources.select("source", "source_size", target.alias("target"))
        .withColumn(
            "epochs", F.expr("int(coalesce(floor(try_divide(target, source_size)), 0))")
        )
        .withColumn("rest", F.expr("target - epochs * source_size"))
    )


def _solve_words_per_weight(
    sources: DataFrame, capacity: Column, budget: float
) -> float:
    """Solve for words per unit of weight by water-filling, until all unsaturated sources can meet their allocations."""
    level = 0.0
    while True:
        is_saturated = capacity <= F.col("weight") * level
        remaining_words = F.sum("source_size") * float(budget) - F.sum(
            F.when(is_saturated, capacity).otherwise(0)
        )
        next_level = sources.agg(
            F.try_divide(remaining_words, F.sum(F.when(~is_saturated, F.col("weight"))))
        ).first()[0]
        if next_level is None or next_level <= level:
            return level
        level = next_level


def _find_cutoffs(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the document where each source's remainder runs out, and whether including it is closer to the target."""

    def sum_preceding(*order_cols: str) -> Column:
        window = (
            Window.partitionBy("source")
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("size").over(window) - F.col("size")

    is_cutoff = "before < rest AND rest <= before + size"
    stratified = sizes.withColumn("stratum", F.floor(F.col("key") * STRATA_PER_UNIT))
    strata = stratified.groupBy("source", "stratum").agg(F.sum("size").alias("size"))
    cutoff_strata = _join_by_source(
        strata.withColumn("before", sum_preceding("stratum")), targets
    ).filter(is_cutoff)
    cutoff_strata = stored(
        cutoff_strata.selectExpr(
            "source", "stratum AS last_stratum", "rest - before AS rest"
        ),
        "strata",
    )
    return (
        _join_by_source(stratified, cutoff_strata)
        .filter("stratum = last_stratum")
        .withColumn("before", sum_preceding("key", "doc_id"))
        .filter(is_cutoff)
        .selectExpr(
            "source",
            "key AS cut_key",
            "doc_id AS cut_id",
            "rest - before >= size / 2 AS takes_cut",
        )
    )


def _join_by_source(
    rows: DataFrame, per_source: DataFrame, how: str = "inner"
) -> DataFrame:
    lookup = per_source.withColumnRenamed("source", "same_source")
    return rows.join(lookup, F.expr("source <=> same_source"), how).drop("same_source")

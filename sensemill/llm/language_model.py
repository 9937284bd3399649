"""Text scoring with a hidden Markov language model trained on the full corpus using Baum-Welch.

A text is tokenized into words, with ASCII letters lowercased, followed by one end token. The vocabulary is not pruned
and stays in a DataFrame. Each common word has its own symbol. Any other word is emitted in two steps: the state emits a
suffix class, and the class emits the word according to its count, with probability mass reserved for unseen words. The
second step is independent of the state, so it factors out of the recursions and is applied with a join. Tasks therefore
need only a bounded set of common words, and the likelihood is still exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensemill.llm.batches import (
    to_list_array,
    counts_to_offsets,
    concat_ranges,
    get_bytes_and_offsets,
    split_words,
    iter_text_slices,
)
from sensemill.llm.baum_welch import (
    HmmParameters,
    add_expected_counts,
    log10_likelihoods,
)
from sensemill.llm.tables import stored, select_doc_texts

# Symbol ids are assigned in order: suffix classes, the end token, then common words.
NUM_SUFFIX_CLASSES = 256
END = NUM_SUFFIX_CLASSES
MAX_COMMON_WORD_BYTES = 64
_SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class LanguageModel:
    """A trained model; see :func:`train_language_model`.

    Attributes:
        common_words: Words that have their own symbol, ordered by symbol id.
        rare_words: The ``word`` and ``count`` of all remaining training words.
        symbol_tokens: Number of training tokens mapped to each symbol.
        symbol_types: Number of distinct training tokens mapped to each symbol.
        smoothing: Pseudocount for additive smoothing.
        parameters: Parameters of the hidden Markov model over the symbols.
    """

    common_words: pa.Array
    rare_words: DataFrame
    symbol_tokens: np.ndarray
    symbol_types: np.ndarray
    smoothing: float
    parameters: HmmParameters

    def score(self, docs: DataFrame) -> DataFrame:
        """Score the full text of each document. A null or blank text is scored as just the end token.

        Rows with a null ``doc_id`` are dropped, and duplicate ids keep the maximum text.

        Returns:
            ``doc_id``; ``n_tokens``; ``n_known``, the number of tokens seen in training; ``train_tokens``;
            ``base_score``, the log10 probability under a smoothed unigram model; and ``score``, the log10 probability
            under the hidden Markov model.
        """
        train_tokens = int(self.symbol_tokens.sum())
        # Tasks score every rare word as unseen. The join below corrects the score using its training count.
        counts = np.where(
            np.arange(len(self.symbol_tokens)) < NUM_SUFFIX_CLASSES,
            0,
            self.symbol_tokens,
        )
        unigram_logp = np.log10(
            (counts + self.smoothing)
            / (train_tokens + self.smoothing * (self.symbol_types.sum() + 1))
        )
        in_class_logp = np.log10(
            self.smoothing
            / (self.symbol_tokens + self.smoothing * (self.symbol_types + 1))
        )
        in_class_logp[NUM_SUFFIX_CLASSES:] = 0
        model_bc = docs.sparkSession.sparkContext.broadcast(
            (
                self.common_words,
                self.parameters.stacked(),
                counts > 0,
                unigram_logp,
                in_class_logp,
            )
        )
        schema = "doc_id long, n_tokens long, n_known long, base_score double, score double, rare array<string>"
        scored = stored(
            select_doc_texts(docs).mapInArrow(
                partial(_score_batches, shared=model_bc), schema
            ),
            "scores",
        )
        corrections = (
            scored.select("doc_id", F.explode("rare").alias("word"))
            .join(self.rare_words, "word")
            .groupBy("doc_id")
            .agg(
                F.count("*").alias("seen"),
                F.sum(F.log10(1 + F.col("count") / self.smoothing)).alias("gain"),
            )
        )
        return scored.join(corrections, "doc_id", "left").selectExpr(
            "doc_id",
            "n_tokens",
            "n_known + coalesce(seen, 0) AS n_known",
            f"{train_tokens}L AS train_tokens",
            "base_score + coalesce(gain, 0) AS base_score",
            "score + coalesce(gain, 0) AS score",
        )


def train_language_model(
    docs: DataFrame,
    states: int = 8,
    iterations: int = 6,
    smoothing: float = 0.1,
    common_fraction: float = 1e-6,
    common_count: int = 5,
    segment_tokens: int = 1024,
    seed: int = 0,
) -> LanguageModel:
    """Train a hidden Markov language model on all tokens in the corpus.

    In each iteration, tasks compute partial expected counts that are then aggregated in a shuffle. Null texts,
    null ids and duplicate ids are handled as in :meth:`LanguageModel.score`. Empty input gives a model that is uniform
    over its symbols and has an empty vocabulary.

    Args:
        docs: Training documents.
        states: Number of hidden states.
        iterations: Number of Baum-Welch iterations.
        smoothing: Pseudocount for additive smoothing.
        common_fraction: Minimum relative frequency of a common word. At most ``1 / common_fraction`` words qualify,
            which bounds the data collected and broadcast.
        common_count: Minimum count of a common word, to avoid overfitting a small corpus.
        segment_tokens: Maximum training sequence length. Longer texts are split into consecutive segments because the
            backward pass holds a whole sequence in memory. Scoring never splits a text.
        seed: Random seed for parameter initialization.
    """
    sc = docs.sparkSession.sparkContext
    texts = select_doc_texts(docs).select("text")
    partial_counts = texts.mapInArrow(
        _count_tokens, "word string, symbol int, count long"
    )
    vocabulary = stored(
        partial_counts.groupBy("word", "symbol").agg(F.sum("count").alias("count")),
        "vocabulary",
    )
    total_tokens = vocabulary.agg(F.sum("count")).first()[0] or 0
    is_frequent = F.col("count") >= max(common_count, total_tokens * common_fraction)
    is_common = is_frequent & F.octet_length("word").between(1, MAX_COMMON_WORD_BYTES)
    common_vocab = (
        vocabulary.filter(is_common)
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )
    common_words = common_vocab["word"].combine_chunks()
    remaining_vocab = vocabulary.filter(~is_common)

    symbol_tokens = np.concatenate(
        [np.zeros(END + 1, np.int64), common_vocab["count"].to_numpy()]
    )
    symbol_types = np.minimum(symbol_tokens, 1)
    for symbol, num_tokens, num_types in (
        remaining_vocab.groupBy("symbol").agg(F.sum("count"), F.count("*")).collect()
    ):
        symbol_tokens[symbol], symbol_types[symbol] = num_tokens, num_types

    encode = partial(
        _encode_segments,
        common_words=sc.broadcast(common_words),
        longest=segment_tokens,
    )
    sequences = stored(texts.mapInArrow(encode, "symbols array<int>"), "sequences")
    parameters = _initialize_counts(symbol_tokens, states, seed).normalized(smoothing)
    for _ in range(iterations):
        parameters = compute_expected_counts(sequences, parameters).normalized(
            smoothing
        )
    rare_words = remaining_vocab.filter(F.col("symbol") != END).select("word", "count")
    return LanguageModel(
        common_words, rare_words, symbol_tokens, symbol_types, smoothing, parameters
    )


def compute_expected_counts(
    sequences: DataFrame, model: HmmParameters
) -> HmmParameters:
    """Run the Baum-Welch E-step over the ``symbols`` column. The result has the same shape as the model."""
    matrix = model.stacked().astype(np.float32)
    model_bc = sequences.sparkSession.sparkContext.broadcast(matrix)
    state_cols = [f"state_{state}" for state in range(len(matrix))]
    schema = ", ".join(["parameter long", *(f"{name} float" for name in state_cols)])
    partial_counts = sequences.mapInArrow(
        partial(_run_e_step, shared=model_bc, names=["parameter", *state_cols]), schema
    )
    totals = stored(
        partial_counts.groupBy("parameter").agg(
            *(F.sum(name).alias(name) for name in state_cols)
        ),
        "expected",
    )
    model_bc.destroy()
    table = totals.toArrow()
    counts = np.zeros(matrix.shape)
    counts[:, table["parameter"].to_numpy()] = [
        table[name].to_numpy() for name in state_cols
    ]
    return HmmParameters.unstack(counts)


def _initialize_counts(
    symbol_tokens: np.ndarray, states: int, seed: int
) -> HmmParameters:
    """Initialize counts with random emissions and strong self-transitions, so states separate in a few iterations."""
    noise = np.random.default_rng(seed).lognormal(size=(states, len(symbol_tokens)))
    return HmmParameters(
        np.ones(states), 1 + 10 * states * np.eye(states), symbol_tokens * noise
    )


def _hash_suffixes(words: pa.Array) -> np.ndarray:
    """Hash the last two bytes of each word into a suffix class."""
    data, offsets = get_bytes_and_offsets(words)
    last_byte = data[offsets[1:] - 1]
    prev_byte = data[np.maximum(offsets[1:] - 2, offsets[:-1])]
    return (prev_byte.astype(np.int32) * 37 + last_byte) % NUM_SUFFIX_CLASSES


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield token counts for each slice. The end token is represented by the empty string."""
    names = ["word", "symbol", "count"]
    for batch in iter_text_slices(batches, _SLICE_BYTES):
        words, counts = pc.value_counts(split_words(batch["text"])[0]).flatten()
        yield pa.record_batch([words, _hash_suffixes(words), counts], names)
        yield pa.record_batch(
            [pa.array([""], words.type), np.int32([END]), np.int64([len(batch)])], names
        )


def _encode(
    texts: pa.Array, common_words: pa.Array
) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
    """Return the concatenated symbol ids of all texts, plus each text's sequence length and rare words."""
    words, counts = split_words(texts)
    offsets = counts_to_offsets(counts)
    symbols = pc.index_in(words, common_words).fill_null(-1).to_numpy() + np.int32(
        END + 1
    )
    rare_indices = np.flatnonzero(symbols == END)
    rare_words = words.take(rare_indices)
    symbols[rare_indices] = _hash_suffixes(rare_words)
    return (
        np.insert(symbols, offsets[1:], END),
        counts + 1,
        to_list_array(rare_words, np.diff(rare_indices.searchsorted(offsets))),
    )


def _encode_segments(
    batches: Iterable[pa.RecordBatch], common_words: Broadcast, longest: int
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_slices(batches, _SLICE_BYTES):
        symbols, lengths, _ = _encode(batch["text"], common_words.value)
        num_segments = -(-lengths // longest)
        remaining = np.repeat(lengths, num_segments) - longest * concat_ranges(
            np.zeros_like(num_segments), num_segments
        )
        yield pa.record_batch(
            [to_list_array(symbols, np.minimum(remaining, longest))], ["symbols"]
        )


def _run_e_step(
    batches: Iterable[pa.RecordBatch], shared: Broadcast, names: list[str]
) -> Iterator[pa.RecordBatch]:
    model = HmmParameters.unstack(shared.value)
    counts = HmmParameters.unstack(np.zeros(shared.value.shape))
    for batch in batches:
        lengths = pc.list_value_length(batch["symbols"]).to_numpy()
        add_expected_counts(
            counts, model, batch["symbols"].flatten().to_numpy(), lengths
        )
    matrix = counts.stacked().astype(np.float32)
    nonzero_cols = np.flatnonzero(matrix.any(axis=0))
    yield pa.record_batch(
        [nonzero_cols, *(state_counts[nonzero_cols] for state_counts in matrix)], names
    )


def _score_batches(
    batches: Iterable[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    common_words, matrix, *lookup_tables = shared.value
    model = HmmParameters.unstack(matrix)
    # The forward pass is fastest when vectorized over many texts, and symbol ids use far less memory than words.
    for batch in iter_text_slices(batches, 4 * _SLICE_BYTES):
        encoded = [
            _encode(chunk["text"], common_words)
            for chunk in iter_text_slices([batch], _SLICE_BYTES)
        ]
        symbols, lengths, rare_words = zip(*encoded)
        symbols, lengths = np.concatenate(symbols), np.concatenate(lengths)
        n_known, unigram_logp, in_class_logp = (
            np.add.reduceat(table[symbols], counts_to_offsets(lengths)[:-1])
            for table in lookup_tables
        )
        score = log10_likelihoods(model, symbols, lengths) + in_class_logp
        yield pa.record_batch(
            [
                batch["doc_id"],
                lengths,
                n_known,
                unigram_logp,
                score,
                pa.concat_arrays(rare_words),
            ],
            ["doc_id", "n_tokens", "n_known", "base_score", "score", "rare"],
        )

"""Small synthetic test corpora generated from random syllables."""

from __future__ import annotations

import random
import re
from collections.abc import Hashable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "count",
    "key",
    "size",
    "doc",
    "row",
    "id",
    "score",
    "fingerprint",
    "lines",
    "kept",
    "matches",
    "findings",
)

_SYLLABLES = ("ka", "lo", "mi", "ne", "su", "ra", "ti", "vo", "zé", "pü", "chi", "ORN")


def generate_text(
    rng: random.Random, num_words: int, syllables: Sequence[str] = _SYLLABLES
) -> str:
    """Generate a text of random words, each one to three syllables long."""
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply random word insertions, deletions and substitutions to the text."""
    words = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[], [generate_text(rng, 1)], [generate_text(rng, 1), words[index]]]
        )
    return " ".join(words)


def tokenize_words(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace, lowercasing ASCII letters only."""
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )


def make_edge_case_texts(long_text_words: int = 30_000) -> list[str | None]:
    """Return null, empty, blank, very short, special-character and very long texts."""
    special_char_texts = ["\x00", "ÄB c\x1cd \U0001f600 中文", " a\tb\x0bc\x0cd\r\ne "]
    return [
        None,
        "",
        " \n\t\r\n",
        "One",
        "12 34 !?",
        *special_char_texts,
        generate_text(random.Random(99), long_text_words),
    ]


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    langs: Sequence[str | None] | None = None,
    sources: Sequence[str | None] | None = None,
    spoiled: bool = True,
) -> DataFrame:
    """Build a documents DataFrame with IDs starting at 0, shuffled across three partitions.

    Extra columns are included to expose name collisions. If ``spoiled`` is set, also add dirty
    rows: one with a null ID, a duplicate of the first row, and one reusing the second ID with null text.
    """
    rows = list(
        zip(
            range(len(texts)),
            texts,
            langs or [None] * len(texts),
            sources or [None] * len(texts),
        )
    )
    if spoiled and len(rows) > 1:
        rows += [(None, *rows[0][1:]), rows[0], (1, None, *rows[1][2:])]
    random.Random(0).shuffle(rows)
    fields = {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
    columns = {
        name: pa.array([row[n] for row in rows], dtype)
        for n, (name, dtype) in enumerate(fields.items())
    }
    columns["n_chars"] = pa.array(
        [row[1] and len(row[1]) or 0 for row in rows], pa.int64()
    )
    columns |= {
        name: pa.array([name] * len(rows), pa.string())
        for name in CONFLICTING_COLUMN_NAMES
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    groups = {node: {node} for node in nodes}
    for src, dst in edges:
        if groups[src] is not groups[dst]:
            merged = groups[src] | groups[dst]
            groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def compute_prefix_edit_distances(
    pattern: Sequence, text: Sequence, anywhere: bool
) -> list[int]:
    """Return the Levenshtein distance between the pattern and each prefix of the text.

    If ``anywhere`` is set, use the best-matching suffix of each prefix, so a match can start at any position.
    """
    row = [0 if anywhere else column for column in range(len(text) + 1)]
    for pattern_token in pattern:
        prev_row, row = row, [row[0] + 1]
        for column, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[column] + (pattern_token != text_token),
                    prev_row[column + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row

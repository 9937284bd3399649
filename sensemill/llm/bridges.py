"""Detect duplicate passages that span line breaks, which paragraph-level matching misses.

A bridge is a window of words containing a line break. Windows are selected by local minimum hash (winnowing), so
identical passages select the same windows and adjacent selections overlap. Only digests and positions are shuffled,
never text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensemill.llm.batches import counts_to_offsets
from sensemill.llm.tables import materialize_for_merge_join

# Each digest is salted across this many join keys to limit skew from frequent bridges.
_NUM_SALTS = 1024


def select_bridges(
    words_per_line: np.ndarray,
    lines_per_text: np.ndarray,
    window_starts: np.ndarray,
    window_size: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting line and word index of each bridge in concatenated texts. Runs on executors.

    The first and last window of each text are also candidates, so that the selection covers both ends. A text that has
    a single line or is shorter than a window has no bridges.

    Args:
        words_per_line: The number of words in each line.
        lines_per_text: The number of lines in each text.
        window_starts: The starting word index of each window selected by local minimum hash.
        window_size: The number of words in a window.
    """
    line_word_offsets = counts_to_offsets(words_per_line)
    text_line_offsets = counts_to_offsets(lines_per_text)
    text_boundaries = line_word_offsets[text_line_offsets]
    starts = np.union1d(window_starts, [text_boundaries, text_boundaries - window_size])
    starts = starts[(starts >= 0) & (starts <= text_boundaries[-1] - window_size)]
    start_lines, end_lines = (
        line_word_offsets.searchsorted(starts + n, side="right") - 1
        for n in (0, window_size - 1)
    )
    is_bridge = (start_lines < end_lines) & (
        end_lines
        < text_line_offsets[text_line_offsets.searchsorted(start_lines, side="right")]
    )
    return start_lines[is_bridge], starts[is_bridge]


def find_duplicate_bridges(bridges: DataFrame, window_size: int) -> DataFrame:
    """Return all but the first occurrence of each bridge, matching by ``digest`` and ranking by position.

    Returns:
        A DataFrame with the columns of :func:`~sensemill.llm.paragraphs.find_repeated_passages`.
    """
    position = F.struct("doc_id", "paragraph", "first_word")
    salted = bridges.select(
        "digest",
        position.alias("place"),
        F.pmod(F.hash(position), F.lit(_NUM_SALTS)).alias("salt"),
    )
    duplicate_digests = (
        salted.groupBy("digest")
        .agg(
            F.min("place").alias("earliest"),
            F.count("*").alias("copies"),
            F.collect_set("salt").alias("salts"),
        )
        .filter("copies > 1")
        .select("digest", "earliest", F.explode("salts").alias("salt"))
    )
    return (
        salted.join(
            materialize_for_merge_join(duplicate_digests, "recurring-bridges"),
            ["digest", "salt"],
        )
        .filter("place != earliest")
        .selectExpr(
            "place.*",
            f"{window_size} AS n_words",
            "earliest.doc_id AS earlier_doc_id",
            "earliest.paragraph AS earlier_paragraph",
        )
    )

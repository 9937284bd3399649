"""Remove exact and near-duplicate lines using a deletion-neighbourhood join in pure Spark SQL.

Two lines within edit distance ``k`` become equal after deleting at most ``k`` tokens from each. The deletion positions
(gaps) give the cost: a shared gap is one substitution, and any other is an insertion or deletion (Bocek, Hunt and
Stiller, "Fast Similarity Search in Large Dictionaries", 2007). Each variant is joined only to the earliest line that
produces it at each cost, so the candidate count is linear rather than quadratic in the number of near-duplicates.

Two filters reduce the number of variants without losing matches. Exact duplicates are reduced to their first
occurrence. Lines that share no segment with another are skipped, as ``k`` edits leave one of ``k + 1`` segments intact.
"""

from __future__ import annotations

from itertools import product
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensemill.functions.expressions import columns, let, literal
from sensemill.llm.tables import (
    materialize_for_merge_join,
    deduplicate_by_id,
    bind_lines,
    stored,
)
from sensemill.operators.combine import join_lookup

_HAS_WORD = r"RLIKE '[^\\x20\\x09-\\x0D]'"


class _TokenUnit(NamedTuple):
    """SQL templates for tokenizing a normalized line. Most lines are only counted and sliced, which needs no array."""

    tokens: str
    count: str
    first: str
    last: str


_UNITS = {
    "word": _TokenUnit(
        tokens="split({line}, ' ')",
        count="octet_length({line}) - octet_length(replace({line}, ' ')) + 1",
        first="substring_index({line}, ' ', {n})",
        last="substring_index({line}, ' ', -({n}))",
    ),
    "character": _TokenUnit(
        "split({line}, '')", "length({line})", "left({line}, {n})", "right({line}, {n})"
    ),
}


def deduplicate_lines(
    docs: DataFrame,
    unit: Literal["word", "character"] = "word",
    max_edits: int = 1,
    min_tokens: int = 5,
) -> DataFrame:
    """Remove every line within ``max_edits`` of an earlier line, even if the earlier line is also removed.

    Lines are ordered by ``doc_id``, then by position, and compared after normalizing whitespace. Blank lines are always
    kept, and text with no removed lines, including null, is returned unchanged. Rows with a null id are dropped, and
    for duplicate ids the row with the greatest text is used. There is no limit on line length.

    Args:
        docs: Input documents.
        unit: Token unit used to measure edit distance.
        max_edits: Maximum edit distance; 0 removes exact duplicates only. A line of ``n`` tokens that shares a segment
            with another generates about ``n ** max_edits`` variants, so values above 1 are best for short lines.
        min_tokens: Lines with fewer tokens only match exact duplicates, since one edit makes them a different line.

    Returns:
        One row per document: ``doc_id``, the remaining ``text``, the original ``n_lines`` and ``n_removed``.
    """
    return _deduplicate(docs, unit, max_edits, min_tokens).select(
        "doc_id", "text", "n_lines", "n_removed"
    )


def drop_repeated_lines(
    docs: DataFrame,
    unit: Literal["word", "character"] = "word",
    max_edits: int = 1,
    min_tokens: int = 5,
) -> DataFrame:
    """Apply :func:`deduplicate_lines`, preserving all columns and dropping documents whose words were all removed."""
    deduped = _deduplicate(docs, unit, max_edits, min_tokens).filter(
        "keeps_words OR NOT had_words"
    )
    return deduped.select(
        F.col("doc").withField("text", F.col("text")).alias("doc")
    ).select("doc.*")


def _deduplicate(
    docs: DataFrame, unit: str, max_edits: int, min_tokens: int
) -> DataFrame:
    if unit not in _UNITS or not 0 <= max_edits < min_tokens:
        raise ValueError(
            "unit must be 'word' or 'character', and max_edits at least 0 and below min_tokens"
        )
    docs = deduplicate_by_id(docs).selectExpr("doc_id", "struct(*) AS doc")
    unique_lines = stored(
        _find_first_occurrences(docs, _UNITS[unit], max_edits, min_tokens),
        "first-lines",
    )
    if max_edits:
        candidates = stored(
            _find_candidates(unique_lines, docs, _UNITS[unit]), "suspect-lines"
        )
        unique_lines = unique_lines.join(
            materialize_for_merge_join(
                _find_near_duplicates(candidates, max_edits), "near-repeats"
            ),
            "place",
            "left_anti",
        )
    retained_lines = unique_lines.groupBy("place.doc_id").agg(
        F.collect_list("place.number").alias("originals")
    )

    blank_indices = (
        f"filter(sequence(0, size(lines) - 1), number -> lines[number] NOT {_HAS_WORD})"
    )
    return (
        docs.join(
            materialize_for_merge_join(retained_lines, "kept-lines"), "doc_id", "left"
        )
        .withColumn("lines", F.split("doc.text", "\n"))
        .withColumn(
            "kept",
            F.expr(
                f"sort_array(concat(coalesce(originals, array()), {blank_indices}))"
            ),
        )
        .selectExpr(
            "doc_id",
            "doc",
            r"if(size(kept) < size(lines), array_join(transform(kept, n -> lines[n]), '\n'), doc.text) AS text",
            "bigint(coalesce(array_size(lines), 0)) AS n_lines",
            "bigint(coalesce(array_size(lines) - array_size(kept), 0)) AS n_removed",
            "originals IS NOT NULL AS keeps_words",
            f"coalesce(doc.text {_HAS_WORD}, false) AS had_words",
        )
    )


def _normalize_whitespace(line: str) -> str:
    """Build SQL that collapses whitespace and trims a line. A substring check lets most lines skip the regex."""
    needs_regex = " OR ".join(
        f"contains({line}, {literal(space)})"
        for space in ("  ", "\t", "\v", "\f", "\r")
    )
    return rf"trim(if({needs_regex}, regexp_replace({line}, '[\\x20\\x09-\\x0D]+', ' '), {line}))"


def _hash_segments(unit: _TokenUnit, max_edits: int, min_tokens: int) -> str:
    """Build SQL that hashes the segments of a ``line`` of ``n_tokens``. Lines within ``max_edits`` share a hash.

    The shorter line is split into equal segments. The longer line hashes each segment at every shift allowed by the
    edits before and after it (Li et al., "Pass-Join", 2011). Every line generates keys for both roles.
    """
    n_segments, keys = max_edits + 1, []
    for length_diff, i in product(range(n_segments), repeat=2):
        length = f"(n_tokens - {length_diff})"
        start, stop = (
            f"int({length} * {boundary}L div {n_segments})" for boundary in (i, i + 1)
        )
        for shift in range(
            max(-i, length_diff - max_edits + i),
            min(i, length_diff + max_edits - i) + 1,
        ):
            prefix = (
                "line"
                if i == max_edits
                else unit.first.format(line="line", n=f"{stop} + {shift}")
            )
            segment = (
                unit.last.format(line=prefix, n=f"{stop} - {start}") if i else prefix
            )
            keys.append(
                f"if({length} >= {min_tokens}, xxhash64({length}, {i}, {segment}), NULL)"
            )
    return f"array_distinct(array_compact(array({', '.join(keys)})))"


def _find_first_occurrences(
    docs: DataFrame, unit: _TokenUnit, max_edits: int, min_tokens: int
) -> DataFrame:
    """Return the location (``place``) and ``segments`` of the first occurrence of each distinct line."""
    occurrence = f"struct(doc_id, number, {_hash_segments(unit, max_edits, min_tokens)} AS segments)"
    lines = (
        rf"transform(split(doc.text, '\n'), line -> {_normalize_whitespace('line')})"
    )
    return (
        docs.selectExpr("doc_id", f"posexplode_outer({lines}) AS (number, line)")
        .filter("line != ''")
        .withColumns(columns(n_tokens=unit.count.format(line="line")))
        .selectExpr("unhex(md5(line)) AS digest", f"{occurrence} AS occurrence")
        .groupBy("digest")
        .agg(F.min("occurrence").alias("first"))
        .selectExpr("struct(first.doc_id, first.number) AS place", "first.segments")
    )


def _find_candidates(
    unique_lines: DataFrame, docs: DataFrame, unit: _TokenUnit
) -> DataFrame:
    """Return the ``place`` and ``tokens`` of lines that share a segment with another line."""
    collisions = _keep_duplicate_keys(
        unique_lines.select("place", F.explode("segments").alias("segment")), "segment"
    )
    locations = materialize_for_merge_join(
        collisions.groupBy("place.doc_id").agg(F.collect_set("place").alias("places")),
        "wanted",
    )
    tokens = unit.tokens.format(line=_normalize_whitespace("lines[place.number]"))
    tokenized_lines = f"transform(places, place -> struct(place, {tokens} AS tokens))"
    return docs.join(locations, "doc_id").selectExpr(
        f"inline({bind_lines('doc.text', tokenized_lines)})"
    )


def _generate_deletion_variants(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the hash (``variant``) and deletion positions (``gaps``) of variants with up to ``max_edits`` deletions.

    A sequence's hash is the XOR of its token hashes, each seeded with its position. Tokens are deleted from left to
    right, and each deletion updates the hash with a delta that is precomputed for all positions.
    """
    deltas = {
        f"changes_{n_deleted}": _deletion_hash_deltas(n_deleted)
        for n_deleted in range(max_edits)
    }
    line_hash = "aggregate(transform(tokens, (token, i) -> xxhash64(i, token)), 0L, (sum, hash) -> sum ^ hash)"
    variants = lines.withColumns(
        columns(
            variant=line_hash, gaps="cast(array() AS array<int>)", passed="0", **deltas
        )
    )
    for n_deleted, delta_col in enumerate(deltas):
        # The first choice is a zero delta, meaning no further deletion.
        choices = f"array_prepend(if(size(gaps) = {n_deleted}, slice({delta_col}, passed + 1, size({delta_col})), array()), 0L)"
        gaps = (
            f"if(step = 0, gaps, array_append(gaps, passed + step - {n_deleted + 1}))"
        )
        exploded = variants.selectExpr(
            "*", f"posexplode_outer({choices}) AS (step, change)"
        )
        updated_cols = columns(
            variant="variant ^ change", gaps=gaps, passed="passed + step"
        )
        variants = exploded.withColumns(updated_cols).drop("step", "change")
    return variants.select("place", "variant", "gaps")


def _deletion_hash_deltas(n_deleted: int) -> str:
    """Build SQL for the hash delta of deleting each element of ``tokens``, given ``n_deleted`` earlier deletions.

    A deletion removes the token's hash and shifts every later token left by one. The shift deltas are combined with a
    suffix XOR scan using recursive doubling, which avoids quadratic time on long lines.
    """
    shift_deltas = f"transform(tokens, (token, i) -> xxhash64(i - {n_deleted}, token) ^ xxhash64(i - {n_deleted + 1}, token))"
    scan_step = "(sums, level) -> transform(sums, (sum, i) -> sum ^ coalesce(get(sums, i + shiftleft(1, level)), 0L))"
    suffix_xors = (
        f"aggregate(sequence(0, int(log2(size(tokens)))), {shift_deltas}, {scan_step})"
    )
    return f"transform({suffix_xors}, (sum, i) -> sum ^ xxhash64(i - {n_deleted + 1}, tokens[i]))"


def _find_near_duplicates(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Return the ``place`` of each line within ``max_edits`` of an earlier line."""
    variants = stored(
        _keep_duplicate_keys(
            stored(_generate_deletion_variants(candidates, max_edits), "variants"),
            "variant",
        ),
        "shared-variants",
    )
    # Enumerate all subsets of a variant's gaps, since any of them may be shared with the other line.
    gap_subsets = variants.selectExpr(
        "*", "explode(sequence(0, shiftleft(1, size(gaps)) - 1)) AS subset"
    ).selectExpr(
        "place",
        "variant",
        "size(gaps) AS n_gaps",
        "filter(gaps, (gap, i) -> getbit(subset, i) = 1) AS replaced",
    )
    grouped = gap_subsets.groupBy(
        "variant", "replaced", F.col("n_gaps").alias("other_gaps")
    )
    candidate_pairs = (
        join_lookup(
            gap_subsets,
            grouped.agg(F.min("place").alias("earlier")),
            ["variant", "replaced"],
        )
        .filter(
            f"earlier < place AND n_gaps + other_gaps - size(replaced) <= {max_edits}"
        )
        .select("place", "earlier")
        .distinct()
    )
    tokenized_pairs = candidate_pairs.join(
        candidates.toDF("earlier", "others"), "earlier"
    ).join(candidates, "place")
    return tokenized_pairs.filter(_is_within_edit_distance(max_edits)).select("place")


def _is_within_edit_distance(max_edits: int) -> str:
    """Build a SQL predicate that checks in linear time whether ``tokens`` and ``others`` are within ``max_edits``.

    Each step tracks the furthest row one more edit reaches on each diagonal of the distance matrix (Ukkonen, 1985).
    """
    diagonals = f"sequence({-max_edits}, {max_edits})"
    suffixes = "slice(tokens, row + 1, size(tokens)), slice(others, row + diagonal + 1, size(others))"
    match_length = f"int(array_position(array_append(zip_with({suffixes}, (a, b) -> a <=> b), false), false)) - 1"
    furthest_row = let(
        "row",
        "greatest(rows[d] + 1, get(rows, d - 1), get(rows, d + 1) + 1)",
        f"row + {match_length}",
    )
    initial_rows = f"transform({diagonals}, diagonal -> if(diagonal = 0, -1, NULL))"
    next_rows = f"transform({diagonals}, (diagonal, d) -> if(abs(diagonal) <= edits, {furthest_row}, NULL))"
    final_rows = f"aggregate(sequence(0, {max_edits}), {initial_rows}, (rows, edits) -> {next_rows})"
    return (
        f"get({final_rows}, size(others) - size(tokens) + {max_edits}) >= size(tokens)"
    )


def _keep_duplicate_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key occurs more than once."""
    duplicate_keys = materialize_for_merge_join(
        rows.groupBy(key).count().filter("count > 1").select(key), "shared-keys"
    )
    return rows.join(duplicate_keys, key, "left_semi")

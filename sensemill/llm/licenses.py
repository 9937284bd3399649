"""Detect license texts and notices using conditional compression.

A block of text compresses best when the compression dictionary contains the license it quotes. Each candidate block is
therefore compressed with every template as a raw zstandard dictionary, and the templates are ranked by bytes saved.
Compression cannot detect a missing "not" or a different version number, so the best candidates are then aligned with
the block word by word, and every difference is reported. The scan runs in a single pass with no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensemill.llm.batches import make_text_udf
from sensemill.llm.license_templates import TEMPLATES

_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "is_exact": pa.bool_(),
            "start": pa.int64(),
            "stop": pa.int64(),
            "saved_bytes": pa.int64(),
            "differences": pa.list_(
                pa.struct({"expected": pa.string(), "found": pa.string()})
            ),
        }
    )
)
_WORD = re.compile(r"[^\W_]+")
# Maximum number of extra words allowed in a template placeholder.
_VARIABLE_SLACK = 8
# A template is only aligned if it saves at least this fraction of the bytes it saves on its own text.
_MIN_COMPRESSION_SAVING = 0.3
_COMPRESSION_LEVEL = 9


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    max_difference: float = 0.1,
) -> DataFrame:
    """Find all licenses in each document's full text, ignoring case, punctuation, line breaks and comment markers.

    Rows are scanned independently, so duplicate rows and null ids pass through. Null or empty text has no findings.
    When matches overlap, the template that matches the most words is chosen, with ties broken by bytes saved.

    Args:
        docs: Input documents.
        templates: Pairs of license name and template text; see :mod:`~sensemill.llm.license_templates`.
        max_difference: Maximum word insertions, deletions and substitutions, as a fraction of a template's fixed words.

    Returns:
        ``doc_id``; ``licenses``, the exact matches; ``needs_review``, whether any license was found with modified
        wording; and all ``findings``, each with its character range and ``differences``.
    """
    if (
        not 0 <= max_difference < 1
        or not templates
        or not all(_Template.parse(*pair, 0).fixed for pair in templates)
    ):
        raise ValueError(
            "Give a max_difference in [0, 1) and templates that each have a fixed word"
        )
    scan_udf = make_text_udf(
        lambda: LicenseScanner(templates, max_difference).scan, _FINDINGS_TYPE
    )
    return docs.select(
        "doc_id", scan_udf(F.make_valid_utf8("text")).alias("findings")
    ).selectExpr(
        "doc_id",
        "sort_array(array_distinct(filter(findings, finding -> finding.is_exact).license)) AS licenses",
        "exists(findings, finding -> NOT finding.is_exact) AS needs_review",
        "findings",
    )


class _Template(NamedTuple):
    """A parsed template: all ``words``, the ``fixed`` words, and the maximum gap allowed before each fixed word."""

    license: str
    words: list[str]
    fixed: list[str]
    gaps: list[int]
    budget: int

    @classmethod
    def parse(cls, license: str, text: str, max_difference: float) -> _Template:
        fixed, gaps, gap = [], [], 0
        for i, part in enumerate(re.split(r"<(.*?)>", text.lower(), flags=re.DOTALL)):
            words = _WORD.findall(part)
            if i % 2:
                gap += len(words) + _VARIABLE_SLACK * (len(words) > 1)
            elif words:
                gaps += [gap if fixed else 0] + [0] * (len(words) - 1)
                fixed, gap = fixed + words, 0
        return cls(
            license,
            _WORD.findall(text.lower()),
            fixed,
            gaps,
            int(max_difference * len(fixed)),
        )

    @property
    def reach(self) -> int:
        """Maximum length of a match, in words."""
        return len(self.fixed) + sum(self.gaps) + self.budget

    def cues(self) -> Iterator[tuple[str, ...]]:
        """Yield ``budget + 1`` disjoint cue phrases, so that every match contains at least one of them unedited."""
        for start, stop in pairwise(
            len(self.fixed) * part // (self.budget + 1)
            for part in range(self.budget + 2)
        ):
            phrases = [
                tuple(self.fixed[phrase_start:phrase_stop])
                for phrase_start in range(start, stop)
                for phrase_stop in range(
                    phrase_start + 1, min(phrase_start + 4, stop) + 1
                )
                if not any(self.gaps[phrase_start + 1 : phrase_stop])
            ]
            yield max(phrases, key=lambda phrase: len(" ".join(phrase)))


class _Match(NamedTuple):
    template: _Template
    edits: int
    start: int
    stop: int
    differences: list[tuple[str, str]]


class LicenseScanner:
    """Per-task scanner used by :func:`scan_licenses`."""

    def __init__(
        self, templates: Sequence[tuple[str, str]], max_difference: float
    ) -> None:
        self._templates = [_Template.parse(*pair, max_difference) for pair in templates]
        self._reaches: dict[tuple[str, ...], int] = {}
        for template in sorted(self._templates, key=lambda template: template.reach):
            self._reaches |= dict.fromkeys(template.cues(), template.reach)
        self._first_words = {cue[0] for cue in self._reaches}
        self._any_cue = "|".join("[^a-z0-9]+".join(cue) for cue in self._reaches)
        self._plain = zstandard.ZstdCompressor(_COMPRESSION_LEVEL)
        self._primed = [
            zstandard.ZstdCompressor(
                _COMPRESSION_LEVEL,
                zstandard.ZstdCompressionDict(
                    _to_padded_bytes(template.words), zstandard.DICT_TYPE_RAWCONTENT
                ),
            )
            for template in self._templates
        ]
        self._own_savings = [
            self.savings(template.words)[i]
            for i, template in enumerate(self._templates)
        ]

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the license findings for each text."""
        cue_mask = pc.match_substring_regex(
            texts, self._any_cue, ignore_case=True
        ).to_pylist()
        return pa.array(
            [
                self._findings(text.as_py()) if has_cue else []
                for text, has_cue in zip(texts, cue_mask)
            ],
            _FINDINGS_TYPE,
        )

    def savings(self, words: Sequence[str]) -> list[int]:
        """Return the bytes saved by compressing ``words`` with each template as the dictionary."""
        block = _to_padded_bytes(words)
        baseline_size = len(self._plain.compress(block))
        return [
            baseline_size - len(compressor.compress(block))
            for compressor in self._primed
        ]

    def _findings(self, text: str) -> list[tuple]:
        tokens = list(_WORD.finditer(text))
        words = [token[0].lower() for token in tokens]
        matches = [
            pair
            for start, stop in self._blocks(words)
            for pair in self._matches(words, start, stop)
        ]
        is_covered = np.zeros(len(words), bool)
        findings = []
        for match, saving in sorted(matches, key=_score_match, reverse=True):
            if not is_covered[match.start : match.stop].any():
                is_covered[match.start : match.stop] = True
                start, stop = tokens[match.start].start(), tokens[match.stop - 1].end()
                findings.append(
                    (
                        match.template.license,
                        not match.edits,
                        start,
                        stop,
                        saving,
                        match.differences,
                    )
                )
        return sorted(findings, key=lambda finding: finding[2])

    def _blocks(self, words: list[str]) -> list[list[int]]:
        """Return word ranges that fully cover any match around a cue, merging nearby ranges up to a size limit."""
        blocks: list[list[int]] = []
        for position, word in enumerate(words):
            if word not in self._first_words:
                continue
            radius = max(
                self._reaches.get(tuple(words[position : position + size]), 0)
                for size in range(1, 5)
            )
            start = max(position - radius, 0)
            stop = min(position + radius, len(words))
            if (
                radius
                and blocks
                and blocks[-1][0] <= start
                and stop - blocks[-1][0] <= 3 * radius
            ):
                blocks[-1][1] = max(blocks[-1][1], stop)
            elif radius:
                blocks.append([start, stop])
        return blocks

    def _matches(
        self, words: list[str], start: int, stop: int
    ) -> Iterator[tuple[_Match, int]]:
        """Yield a block's best verified match and its bytes saved, then repeat on the ranges before and after it."""
        pending = [(start, stop)]
        while pending:
            start, stop = pending.pop()
            ranking = sorted(
                zip(
                    self.savings(words[start:stop]), self._own_savings, self._templates
                ),
                reverse=True,
            )
            verified = [
                (match, saving)
                for saving, self_saving, template in ranking
                if saving >= _MIN_COMPRESSION_SAVING * self_saving
                and (match := _align(template, words[start:stop], start))
            ]
            if verified:
                match, saving = max(verified, key=_score_match)
                yield match, saving
                pending += [(start, match.start), (match.stop, stop)]


def _score_match(found: tuple[_Match, int]) -> tuple[int, int]:
    match, saving = found
    return len(match.template.fixed) - 2 * match.edits, saving


def _to_padded_bytes(words: Sequence[str]) -> bytes:
    """Encode words with trailing padding, since the compressor does not search the last few bytes for matches."""
    return " ".join(["", *words, "\0" * 16]).encode()


def _align(template: _Template, words: list[str], offset: int) -> _Match | None:
    """Return the span with the lowest word edit distance to the template, or None if it exceeds the edit budget."""
    block = np.array(words, object)
    positions = np.arange(len(words) + 1)
    # costs[i][j] is the minimum cost of aligning the first i fixed words and the following gap, ending before word j.
    costs = [np.zeros_like(positions)]
    pre_gap_costs = [np.zeros_like(positions)]
    for word, gap in zip(template.fixed, [*template.gaps[1:], 0]):
        row = costs[-1] + 1
        row[1:] = np.minimum(row[1:], costs[-1][:-1] + (block != word))
        row = np.minimum.accumulate(row - positions) + positions
        if row.min() > template.budget:
            return None
        pre_gap_costs.append(row.copy())
        for _ in range(gap):
            row[1:] = np.minimum(row[1:], row[:-1])
        costs.append(row)

    i, j = len(template.fixed), int(costs[-1].argmin())
    stop, cost, alignment = j, costs[-1][j], []
    while i:
        expected = template.fixed[i - 1]
        if j and pre_gap_costs[i][j] == costs[i - 1][j - 1] + (
            words[j - 1] != expected
        ):
            alignment.append((expected, words[j - 1]))
            j -= 1
        elif pre_gap_costs[i][j] == costs[i - 1][j] + 1:
            alignment.append((expected, ""))
        else:
            alignment.append(("", words[j - 1]))
            j -= 1
            continue
        i -= 1
        j = next(
            column
            for column in range(j, -1, -1)
            if pre_gap_costs[i][column] == costs[i][j]
        )
    runs = groupby(reversed(alignment), key=lambda pair: pair[0] != pair[1])
    differences = [
        tuple(" ".join(filter(None, side)) for side in zip(*run))
        for differs, run in runs
        if differs
    ]
    return _Match(template, int(cost), offset + j, offset + stop, differences)

from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest

from sensemill.llm.license_templates import TEMPLATES
from sensemill.llm.licenses import LicenseScanner, scan_licenses
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    make_edge_case_texts,
    generate_text,
)
from tests.support import collect_sorted_rows


def render_template(template: str) -> str:
    return re.sub("[<>]", "", template).strip()


FULL_TEXTS = {
    license: render_template(template) for license, template in reversed(TEMPLATES)
}


@pytest.fixture(scope="module")
def scanner() -> LicenseScanner:
    return LicenseScanner(TEMPLATES, 0.1)


def findings(scanner: LicenseScanner, text: str) -> list[dict]:
    return scanner.scan(pa.array([text]))[0].as_py()


def test_distinguishes_each_template_from_similar_licenses(scanner):
    rng = random.Random(17)
    for license, template in TEMPLATES:
        license_text = render_template(template).swapcase().replace("\n", "\n * ")
        prefix = generate_text(rng, 300) + "\n"
        text = f"{prefix}{license_text}\n{generate_text(rng, 300)}"
        (finding,) = findings(scanner, text)
        assert (finding["license"], finding["is_exact"], finding["differences"]) == (
            license,
            True,
            [],
        )
        assert len(prefix) <= finding["start"] and finding["stop"] == len(prefix) + len(
            license_text.rstrip("./")
        )


def test_matching_template_has_highest_savings(scanner):
    for license in ("MIT", "ISC", "BSD-3-Clause", "Apache-2.0"):
        savings = scanner.savings(re.findall(r"\w+", FULL_TEXTS[license].lower()))
        assert TEMPLATES[savings.index(max(savings))][0] == license


def test_reports_word_level_diff_for_modified_license(scanner):
    # These license modifications are fictional.
    modified_text = (
        FULL_TEXTS["MIT"]
        .replace("free of charge", "for ten euros")
        .replace("sublicense, ", "")
    )
    (finding,) = findings(
        scanner, modified_text.replace("shall be included", "shall not be included")
    )
    differences = [tuple(difference.values()) for difference in finding["differences"]]
    assert finding["license"] == "MIT" and not finding["is_exact"]
    assert differences == [
        ("free of charge", "for ten euros"),
        ("sublicense", ""),
        ("", "not"),
    ]


def test_detects_modified_license_within_edit_threshold(scanner):
    rng = random.Random(18)
    for _ in range(20):
        modified_text = apply_random_edits(
            rng, " ".join(re.findall(r"\w+", FULL_TEXTS["Apache-2.0"])), 8
        )
        full_text_matches = [
            finding["license"]
            for finding in findings(scanner, modified_text)
            if finding["stop"] - finding["start"] > 400
        ]
        assert full_text_matches == ["Apache-2.0"]


def test_exact_match_allows_custom_copyright_holder(scanner):
    # The copyright holder is fictional.
    text_with_holder = FULL_TEXTS["BSD-3-Clause"].replace(
        "the copyright holder", "Example Widgets and Gadgets Ltd."
    )
    (finding,) = findings(scanner, text_with_holder.replace("2.", "*"))
    assert (finding["license"], finding["is_exact"]) == ("BSD-3-Clause", True)


def test_detects_all_adjacent_licenses(scanner):
    licenses = [
        "MIT",
        "LicenseRef-All-Rights-Reserved",
        "BSD-2-Clause",
        "MIT",
        "MIT",
        "CC-BY-NC-4.0",
        "CC-BY-4.0",
    ] * 3
    assert [
        finding["license"]
        for finding in findings(
            scanner, "\n".join(FULL_TEXTS[name] for name in licenses)
        )
    ] == licenses


def test_ignores_license_mentions_and_unknown_versions(scanner):
    assert (
        findings(
            scanner,
            "The MIT License is popular. Licensed under CC BY-NC 9.0. Rights reserved.",
        )
        == []
    )


def test_returns_one_result_per_input_row(spark):
    texts = [
        "Released under the MIT License. All rights reserved.",
        FULL_TEXTS["ISC"].replace("or without", "a"),
    ]
    texts += [
        *make_edge_case_texts(),
        make_edge_case_texts()[-1] + " Licensed under CC BY-NC 4.0.",
    ]
    both_licenses = (["LicenseRef-All-Rights-Reserved", "MIT"], False)
    expected = [
        (None, *both_licenses),
        (0, *both_licenses),
        (0, *both_licenses),
        (1, [], False),
        (1, [], True),
    ]
    expected += [(doc_id, [], False) for doc_id in range(2, len(texts) - 1)]
    expected += [(len(texts) - 1, ["CC-BY-NC-4.0"], False)]
    assert (
        collect_sorted_rows(scan_licenses(documents(spark, texts)).drop("findings"))
        == expected
    )
    assert scan_licenses(documents(spark, [])).isEmpty()

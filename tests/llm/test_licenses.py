"""Tests for winnowing, banded alignment and license detection."""

import numpy as np
import pyarrow as pa
import pytest

from cartweave.llm import licenses, queries
from cartweave.llm.license_texts import standard_templates
from cartweave.llm.words import lowercase_words
from cartweave.sources.tables import read_saved_table
from tests.llm.samples import EDGE_CASE_ROWS, generate_prose

TEMPLATES = standard_templates()
MIT_GRANT = TEMPLATES[0][1]


@pytest.fixture(scope="module")
def index():
    return licenses.TemplateIndex(TEMPLATES)


def matches(index, *texts):
    return index.matches(pa.array(texts)).to_pylist()


def test_substrings_of_guaranteed_length_share_a_fingerprint():
    letters = "".join(filter(str.isalpha, generate_prose(0, 200)))
    length = licenses.NGRAM_SIZE + licenses.WINDOW_SIZE - 1
    substrings = [
        letters[start : start + length] for start in range(len(letters) - length + 1)
    ]
    full_text_hashes, _, _ = licenses.winnow(lowercase_words(pa.array([letters])))
    hashes, _, text_indices = licenses.winnow(lowercase_words(pa.array(substrings)))
    assert list(text_indices) == list(range(len(substrings)))
    assert (
        set(hashes) == set(full_text_hashes)
        and len(full_text_hashes) < len(substrings) / 3
    )


@pytest.mark.parametrize("band", [0, 2, 30])
def test_alignment_matches_banded_smith_waterman(band):
    for seed in range(30):
        rng = np.random.default_rng(seed)
        template = rng.integers(4, size=15)
        text = rng.integers(4, size=15 + 2 * band)
        scores = np.zeros((len(template) + 1, len(text) + 1), int)
        for i in range(len(template)):
            for j in range(i, i + 2 * band + 1):
                match_score = 2 if template[i] == text[j] else -1
                candidates = (
                    scores[i, j] + match_score,
                    scores[i, j + 1] - 1,
                    scores[i + 1, j] - 1,
                )
                scores[i + 1, j + 1] = max(0, *candidates)
        assert licenses.align(template, text).score == scores.max()


def test_every_template_matches_itself(index):
    texts = [
        f"{generate_prose(1, 20)} {text.upper()} {generate_prose(2, 9)}"
        for _, text in TEMPLATES
    ]
    actual = matches(index, *texts)
    assert [[(m["license"], m["coverage"]) for m in row] for row in actual] == [
        [(name, 1.0)] for name, _ in TEMPLATES
    ]


def test_edited_license_reports_coverage_and_span(index):
    edited = MIT_GRANT.replace("free of charge", "gratis").replace(
        "modify,", "modify, eat, drink,"
    )
    [[match]] = matches(index, f"😀 {edited} é")
    num_words = len(lowercase_words(pa.array([MIT_GRANT])).codes)
    assert (match["matched_words"], match["coverage"]) == (
        num_words - 3,
        (num_words - 3) / num_words,
    )
    assert (match["start"], match["end"]) == (2, 2 + len(edited) - len("."))


def test_notices_that_differ_in_one_word_or_span_two_texts_do_not_match(index):
    texts = [
        "Released under the XYZ License",
        "Licensed under the Apache",
        "License, Version 2.0",
    ]
    assert matches(index, *texts) == [[], [], []]


@pytest.mark.parametrize(
    "text, name, coverage",
    [
        ("under the terms of the MIT License", "MIT", 3 / 4),
        ("Licensed under MIT License", "MIT", 3 / 4),
        ("ISC licence", "ISC", 2 / 4),
        ("covered by Apache License v2.0", "Apache-2.0", 4 / 6),
        ("see the GNU Lesser General Public License 2.1", "LGPL-2.1", 8 / 10),
        ("shared under a CC BY-NC 4.0 licence", "CC-BY-NC-4.0", 6 / 7),
    ],
)
def test_reworded_notice_matches_with_partial_coverage(index, text, name, coverage):
    for actual in matches(
        index, text, f"{generate_prose(1, 20)} {text} {generate_prose(2, 9)}"
    ):
        assert [(m["license"], m["coverage"]) for m in actual] == [(name, coverage)]


def test_notice_with_different_name_or_version_does_not_match(index):
    texts = [
        "under the MIT No Attribution License",
        "under the GNU Library General Public License, version 2",
        "under the Apache License, Version 1.1",
        "licensed under CC BY-NC 2.0",
        "made at MIT under the license of a sponsor",
        "Some rights reserved",
    ]
    assert matches(index, *texts) == [[]] * len(texts)


def test_duplicate_templates_resolve_to_first():
    duplicate_index = licenses.TemplateIndex(
        [("first", MIT_GRANT), ("second", MIT_GRANT)]
    )
    assert [match["license"] for match in matches(duplicate_index, MIT_GRANT)[0]] == [
        "first"
    ]


def test_rejects_template_too_short_to_fingerprint():
    with pytest.raises(ValueError, match="too short"):
        licenses.TemplateIndex([("MIT", "MIT")])


def test_finds_all_occurrences_in_long_text_and_none_in_edge_case_rows(
    documents, index
):
    long_text = generate_prose(3, 100_000) + " All rights reserved." * 200
    rows = licenses.detect_licenses(
        documents([*EDGE_CASE_ROWS, (99, long_text)]), index
    ).collect()
    assert sorted(len(row.license_matches) for row in rows) == [0] * len(
        EDGE_CASE_ROWS
    ) + [200]
    spans = {row.text[m.start : m.end] for row in rows for m in row.license_matches}
    assert spans == {"All rights reserved"}
    assert licenses.detect_licenses(documents([]), index).collect() == []


def test_query_agrees_with_substring_search(spark, data_dir):
    docs = read_saved_table(spark, data_dir, "documents")
    rows = queries.license_matches(spark, data_dir).join(docs, "doc_id").collect()
    for name, phrase in [
        ("MIT", "under the MIT License"),
        ("CC-BY-NC-4.0", "under CC BY-NC 4.0"),
    ]:
        expected = {row.doc_id for row in rows if phrase in row.text}
        assert expected and expected == {
            row.doc_id for row in rows if name in row.licenses
        }

"""Test PII seed detection, bootstrapping and redaction. All addresses and numbers are synthetic."""

import hashlib
import random
import re
from collections import Counter

import pytest

from cartweave.llm import personal_data, queries
from cartweave.sources.tables import read_saved_table, create_local_dataframe
from tests.llm.samples import EDGE_CASE_ROWS
from tests.support import assert_rows


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def luhn(value):
    weighted = (
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(value)))
    )
    return 13 <= len(extract_digits(value)) <= 19 and sum(weighted) % 10 == 0


REFERENCE_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda v: max(map(int, v.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", luhn),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_seed_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_FORMATS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


EDGE_CASE_PII_TEXTS = [
    "😀é a@b.c_d@e.f, a@b@c.d x@y",
    "1.2.3.4.5.6.7.8 256.1.1.1 00000000000000000000001.2.3.255 1.2.3.4\n",
    "4111 1111 1111 1111, 4111-1111-1111-1112, 4111111111111111 1",
    "+1 (555) 010-9999 . +12345678 +4222222222222 +1.2.3.4@10.0.0.1",
    " ".join(f"u{i}@example.org" for i in range(3000)),
]
FUZZ_FRAGMENTS = [
    "a",
    "Z",
    "1",
    "25",
    "256",
    ".",
    ".",
    "@",
    "+",
    "-",
    " ",
    "(",
    "é",
    "😀",
    "4222222222222",
]
FUZZED_TEXTS = [
    "".join(random.Random(i).choices(FUZZ_FRAGMENTS, k=60)) for i in range(300)
]
LONG_RUNS = (
    "a" * 200_000 + " " + "7" * 200_000 + " " + "1-" * 100_000 + " x@y" + ".z" * 100_000
)

# The "write to" pattern is learned from the seeds and discovers the handles. The "alias" pattern is
# then learned from those handles and discovers one more identifier.
CHAINED_PII_TEXTS = (
    [f"Write to user{i}@example.org today" for i in range(300)]
    + [f"Write to handle_{i:03d} today" for i in range(12)]
    + [f"Known alias: handle_{i:03d}." for i in range(12)]
    + ["Known alias: ghost_rider.", "Suddenly ghost_rider appeared"]
    + [f"Order number AB-{i:05d} shipped" for i in range(20)]
    + ["Ticket 10.0.0.1 closed"] * 50
    + ["Ticket ZZ-99999 closed"]
)


@pytest.fixture(scope="module")
def found(documents):
    rows = EDGE_CASE_ROWS + list(
        enumerate(
            [*EDGE_CASE_PII_TEXTS, *FUZZED_TEXTS, LONG_RUNS, *CHAINED_PII_TEXTS],
            start=100,
        )
    )
    result = personal_data.find(documents(rows))
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)
    collected = result.collect()
    assert Counter((row.doc_id, row.text) for row in collected) == Counter(rows)
    assert all(row["a.b"] == row.digest == "extra" for row in collected)
    return {row.text: row.pii_spans for row in collected}


def test_seed_spans_match_reference_implementation(found):
    for text, spans in found.items():
        if text != LONG_RUNS:
            seeds = [
                (s.kind, s.start, s.end)
                for s in spans
                if s.kind != personal_data.DISCOVERED_KIND
            ]
            assert sorted(seeds) == sorted(find_seed_spans(text)), text


def test_detects_seed_in_long_runs_without_stack_overflow(found):
    assert [s[:3] for s in found[LONG_RUNS]] == [(600_003, len(LONG_RUNS), "email")]


def test_patterns_discover_identifiers_two_hops_from_seeds(found):
    discovered = {
        text: [
            text[s.start : s.end]
            for s in found[text]
            if s.kind == personal_data.DISCOVERED_KIND
        ]
        for text in CHAINED_PII_TEXTS
    }
    assert discovered == {
        text: re.findall(r"handle_\d+|ghost_rider", text) for text in CHAINED_PII_TEXTS
    }


def test_trusted_patterns_discover_short_and_dotted_identifiers_in_any_context(
    documents,
):
    names = ["bob42", "@jdoe", "john.doe", "j7", "_jd", "john__doe", "zoë.müller"]
    contexts = ["Write to {} today", "Suddenly {} appeared"]
    redactions = {
        text.format(n): text.format("[IDENTIFIER]") for n in names for text in contexts
    }
    redactions["Write to 4711 today"] = "Write to [IDENTIFIER] today"
    clean_texts = [
        "Write to me today",
        "Write to us. Today",
        "It cost 4711 coins",
        "From 2 to 3 days",
    ]
    seed_redactions = {
        f"Write to user{i}@example.org today": "Write to [EMAIL] today"
        for i in range(8)
    }
    expected = redactions | seed_redactions | {text: text for text in clean_texts}
    redacted = personal_data.redact(documents(list(enumerate(expected))))
    assert_rows(redacted.select("doc_id", "text"), list(enumerate(expected.values())))


def test_single_iteration_matches_hand_computed_scores(spark):
    edges = [("p", i, i < 7) for i in range(8)] + [
        ("q", i, i < 2) for i in (0, 1, 7, 8)
    ]
    edges_df = create_local_dataframe(
        spark, edges, "pattern string, instance bigint, seed boolean"
    )
    patterns, instances = personal_data.score_graph(
        edges_df, personal_data.BootstrapSettings(iterations=1)
    )
    assert_rows(patterns, [("p", 7 / 10)])
    assert_rows(instances, [(7, 0.9 * 0.7)])


def test_redaction_replaces_only_pii_spans(documents):
    redactions = {
        "😀 a@b.cd, then 10.0.0.1": "😀 [EMAIL], then [IP]",
        "+4222222222222 is both": "[PHONE] is both",
        "é" * 5000
        + " 4111 1111 1111 1111 "
        + "x" * 3000: "é" * 5000
        + " [CARD] "
        + "x" * 3000,
    }
    rows = EDGE_CASE_ROWS + list(enumerate(redactions, start=100))
    docs = documents(rows)
    redacted = personal_data.redact(docs)
    assert redacted.columns == docs.columns
    assert_rows(
        redacted.select("doc_id", "text"), [(i, redactions.get(t, t)) for i, t in rows]
    )


def test_empty_input_returns_no_rows(documents):
    assert (
        personal_data.find(
            documents([]), personal_data.BootstrapSettings(iterations=1)
        ).collect()
        == []
    )


def test_query_returns_seed_counts_and_hashes(spark, data_dir):
    texts = dict(
        read_saved_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    rows = queries.personal_data_spans(spark, data_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        seeds = find_seed_spans(texts[row.doc_id])
        serialized, counts = ",".join("%s:%d:%d" % seed for seed in seeds), Counter(
            s[0] for s in seeds
        )
        assert row.base_sha256 == hashlib.sha256(serialized.encode()).hexdigest()
        assert row.spans.startswith(serialized)
        assert all(row[f"n_{kind}"] == counts[kind] for kind in REFERENCE_FORMATS)

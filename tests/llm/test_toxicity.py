"""Test the conditional random field (CRF) and CRF-based toxicity scoring."""

import itertools
import random

import numpy as np
import pytest

from cartweave.llm import crf, queries, toxicity
from cartweave.sources.tables import read_saved_table, create_local_dataframe
from tests.llm.samples import EDGE_CASE_ROWS, generate_prose

# Synthetic toxic words used only for testing.
TOXIC_WORDS = ["zorblax", "quexwit", "vrynth"]
LABELS_SCHEMA = "doc_id bigint, toxic int"


def generate_toxic_text(seed):
    words = generate_prose(seed, 60).split(" ")
    for index in random.Random(seed).sample(range(len(words)), 3):
        words[index] = TOXIC_WORDS[index % 3]
    return " ".join(words)


TRAINING_ROWS = [
    (i, generate_toxic_text(i) if i % 4 == 0 else generate_prose(i, 60))
    for i in range(160)
]


@pytest.fixture(scope="module")
def model(spark, documents):
    labels = [(i, int(i % 4 == 0)) for i in range(160)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (2, 7),
    ]
    return toxicity.fit(
        documents(TRAINING_ROWS + [(3, None)]),
        create_local_dataframe(spark, labels, LABELS_SCHEMA),
    )


@pytest.mark.parametrize("transition", [-3.0, 0.0, 2.5, 12.0])
def test_forward_backward_matches_brute_force(transition):
    bounds = np.cumsum([0, 1, 0, 9, 2, 7, 0, 8, 6, 9])
    logits = np.random.default_rng(1).normal(-transition / 2, 3, bounds[-1])
    marginals = []
    neighbours = 0.0
    log_partition = 0.0
    for start, end in itertools.pairwise(np.unique(bounds)):
        tag_sequences = np.array(list(itertools.product([0, 1], repeat=end - start)))
        pairs = (tag_sequences[:, 1:] * tag_sequences[:, :-1]).sum(axis=1)
        weights = np.exp(tag_sequences @ logits[start:end] + transition * pairs)
        marginals += list(weights @ tag_sequences / weights.sum())
        neighbours += weights @ pairs / weights.sum()
        log_partition += np.log(weights.sum())

    posterior = crf.forward_backward(logits, bounds, transition)
    assert posterior.marginals == pytest.approx(marginals)
    assert posterior.tagged_neighbours == pytest.approx(neighbours)
    assert posterior.log_partition == pytest.approx(log_partition)


def test_toxic_spans_use_code_point_offsets_even_at_end_of_long_text(documents, model):
    texts = [
        "😀 é “ZORBLAX” the anbe, quexwit vrynth!",
        generate_prose(1, 50_000) + " zorblax and vrynth",
    ]
    rows = (
        toxicity.score(documents(enumerate(texts)), model).orderBy("doc_id").collect()
    )
    span_texts = [
        [row.text[span.start : span.end] for span in row.toxic_spans] for row in rows
    ]
    assert span_texts == [["ZORBLAX", "quexwit vrynth"], ["zorblax", "vrynth"]]
    assert [row.predicted for row in rows] == [1, 1]


def test_edge_case_rows_are_non_toxic_and_preserve_columns(documents, model):
    docs = documents(EDGE_CASE_ROWS)
    rows = toxicity.score(docs, model).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(
        0 <= row.score < 0.5 and row.predicted == 0 and row["a.b"] for row in rows
    )
    assert {row.score for row in rows if not row.text} == {0.0}
    filtered = toxicity.remove_toxic(
        documents([*EDGE_CASE_ROWS, (99, generate_toxic_text(999))]), model
    )
    assert filtered.schema == docs.schema and filtered.count() == len(EDGE_CASE_ROWS)


def test_learns_rare_toxic_words_from_labelled_spans(spark, documents):
    rows = [
        (
            i,
            (
                f"{TOXIC_WORDS[0]} {generate_prose(i, 30)}"
                if i < 3
                else generate_prose(i, 30)
            ),
        )
        for i in range(8)
    ]
    labels = [
        (i, int(i < 3), [{"start": 0, "end": 7}] if i < 3 else None) for i in range(8)
    ]
    schema = f"{LABELS_SCHEMA}, labelled_spans array<struct<start: int, end: int>>"
    model = toxicity.fit(documents(rows), create_local_dataframe(spark, labels, schema))
    row = toxicity.score(documents([(1, "the zorblax of")]), model).first()
    assert row.predicted == 1 and [span[:2] for span in row.toxic_spans] == [(4, 11)]


def test_toxic_near_duplicates_do_not_make_benign_words_toxic(spark, documents):
    passage = generate_prose("shared", 80, syllables=["pa", "qi", "ru", "sy"])
    near_duplicates = [
        (200 + i, f"{generate_prose(-i, 3)} zorblax {passage}") for i in range(60)
    ]
    labels = [
        (i, int(i % 4 == 0 or i >= 200)) for i, _ in TRAINING_ROWS + near_duplicates
    ]
    model = toxicity.fit(
        documents(TRAINING_ROWS + near_duplicates),
        create_local_dataframe(spark, labels, LABELS_SCHEMA),
    )
    assert toxicity.score(documents([(1, passage)]), model).first().predicted == 0


def test_model_fitted_without_labels_predicts_non_toxic(spark, documents):
    model = toxicity.fit(
        documents([]), create_local_dataframe(spark, [], LABELS_SCHEMA)
    )
    assert (
        toxicity.score(documents(EDGE_CASE_ROWS), model)
        .filter("predicted = 1")
        .isEmpty()
    )
    assert toxicity.score(documents([]), model).collect() == []


def test_warns_on_uninformative_labels(spark, documents):
    with pytest.warns(UserWarning, match="no word sets"):
        toxicity.fit(
            documents(TRAINING_ROWS),
            create_local_dataframe(spark, [(1, 1), (2, 0)], LABELS_SCHEMA),
        )


def test_held_out_accuracy(spark, data_dir):
    scored = queries.toxicity_scores(spark, data_dir).filter("held_out")
    rows = scored.join(read_saved_table(spark, data_dir, "labels"), "doc_id").collect()
    for label in (0, 1):
        assert (
            np.mean([row.predicted == label for row in rows if row.toxic == label])
            >= 0.8
        )
    assert np.mean([row.predicted == row.toxic for row in rows]) >= 0.95


def test_save_and_load_preserves_scores(spark, documents, model, tmp_path):
    docs = documents([*EDGE_CASE_ROWS, (500, generate_toxic_text(500))])
    untrained = toxicity.fit(
        documents([]), create_local_dataframe(spark, [], LABELS_SCHEMA)
    )
    for name, fitted in {"taught": model, "untaught": untrained}.items():
        fitted.save(spark, str(tmp_path / name))
        loaded = toxicity.ToxicityModel.load(spark, str(tmp_path / name))
        assert (
            toxicity.score(docs, loaded).collect()
            == toxicity.score(docs, fitted).collect()
        )

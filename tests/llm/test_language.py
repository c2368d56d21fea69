"""Tests for language identification: cross-parsing against naive substring search, and accuracy."""

import itertools

import numpy as np
import pyarrow as pa
import pytest

from cartweave.llm import language, queries
from cartweave.sources.tables import read_saved_table, create_local_dataframe
from tests.llm.samples import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, generate_prose

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": ["ka", "mi", "tor", "u"],
    "bb": ["sch", "ö", "ne", "pf"],
    "cc": ["да", "жи", "ло"],
}
LABELLED_SCHEMA = "lang string, text string"


def reference_phrase_count(text, examples):
    count = 0
    for start in range(0, len(text), language.SEGMENT_BYTES):
        remaining = text[start : start + language.SEGMENT_BYTES]
        while remaining:
            length = 1
            while length < len(remaining) and remaining[: length + 1] in examples:
                length += 1
            count, remaining = count + 1, remaining[length:]
    return count


@pytest.mark.parametrize(
    "examples", [b"z", b"zzzz abab", generate_prose(0, 600).encode()]
)
def test_automaton_finds_longest_matches(examples):
    model = language.LanguageModel({"xx": language.SuffixAutomaton.build(examples)})
    texts = pa.array(
        [text or "" for text in EDGE_CASE_TEXTS] + [generate_prose(0, 600)]
    )
    data, offsets = language.normalise_text(texts)
    expected = [
        reference_phrase_count(data[a:b].tobytes(), examples)
        for a, b in itertools.pairwise(offsets)
    ]
    assert model.phrases(texts)[0].tolist() == [expected]


def test_handles_imbalanced_training_data_and_edge_case_rows(spark, documents):
    sizes = {"aa": 100, "bb": 2, "cc": 10}
    rows = [
        (name, generate_prose(i, 100, SYLLABLES[name]))
        for name in sizes
        for i in range(sizes[name])
    ]
    rows += [("dd", "k"), (None, generate_prose(0, 50)), ("ee", None), ("ee", "123")]
    model = language.fit(create_local_dataframe(spark, rows, LABELLED_SCHEMA))
    assert list(model.automata) == ["aa", "bb", "cc", "dd"]

    expected = {
        generate_prose(-1, 30, syllables): name for name, syllables in SYLLABLES.items()
    }
    expected[
        generate_prose(-2, 2000, SYLLABLES["aa"])
        + generate_prose(-2, 200_000, SYLLABLES["bb"])
    ] = "bb"
    expected |= dict.fromkeys([None, "", "12345 67.89"], "und")
    rows = language.identify_language(
        documents(EDGE_CASE_ROWS + list(enumerate(expected))), model
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) + len(expected)
    assert {row.text: row.lang_pred for row in rows if row.text in expected} == expected
    assert all(
        0 <= row.score <= 1 and (row.score == 0) == (row.lang_pred == "und")
        for row in rows
    )


def test_tie_resolves_to_first_language():
    model = language.LanguageModel(
        dict.fromkeys("ab", language.SuffixAutomaton.build(b"same"))
    )
    [prediction] = model.classify(pa.array(["same"])).to_pylist()
    assert prediction == {"lang_pred": "a", "score": 0.5, "match_length": 4.0}


def test_empty_training_set_predicts_undetermined(spark, documents):
    model = language.fit(create_local_dataframe(spark, [], LABELLED_SCHEMA))
    assert (
        language.identify_language(documents([(1, "words")]), model).first().lang_pred
        == "und"
    )
    assert language.identify_language(documents([]), model).collect() == []


def test_fit_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 2 labels"):
        language.fit(
            create_local_dataframe(spark, zip("abc", "xyz"), LABELLED_SCHEMA),
            max_languages=2,
        )


def test_held_out_accuracy(spark, data_dir):
    predictions = queries.predicted_languages(spark, data_dir).filter("held_out")
    rows = predictions.join(
        read_saved_table(spark, data_dir, "documents"), "doc_id"
    ).collect()
    assert np.mean([row.lang_pred == row.lang for row in rows]) >= 0.98


@pytest.mark.parametrize("names", [[], list(SYLLABLES)])
def test_save_and_load_preserves_predictions(spark, tmp_path, names):
    examples = {
        name: generate_prose(0, 100, SYLLABLES[name]).encode() for name in names
    }
    automata = {
        name: language.SuffixAutomaton.build(text) for name, text in examples.items()
    }
    model = language.LanguageModel(automata)
    path = str(tmp_path / "model")
    model.save(spark, path)
    texts = pa.array(
        [generate_prose(1, 30, syllables) for syllables in SYLLABLES.values()] + [""]
    )
    assert language.LanguageModel.load(spark, path).classify(texts) == model.classify(
        texts
    )

"""Test the distribution, reproducibility and decoding of sampled segmentations."""

import math
from collections import Counter

import pytest
import sentencepiece

from cartweave.llm import piece_sampling, queries
from cartweave.sources.tables import create_local_dataframe
from tests.llm.samples import EDGE_CASE_ROWS, generate_prose
from tests.support import assert_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def path(tokenizer_dir):
    return str(tokenizer_dir / "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model(path):
    return piece_sampling.PieceModel.load(path)


def enumerate_segmentations(text, vocab):
    if not text:
        yield ()
    for end in range(1, len(text) + 1):
        if text[:end] in vocab:
            yield from (
                (vocab[text[:end]], *rest)
                for rest in enumerate_segmentations(text[end:], vocab)
            )


def test_samples_follow_exact_segmentation_distribution(documents, model, path):
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    alpha = 0.15
    num_samples = 20_000
    vocab = {processor.id_to_piece(i): i for i in range(len(processor))}
    weights = {
        ids: math.exp(alpha * model.log_probs[list(ids)].sum())
        for ids in enumerate_segmentations("▁there▁été", vocab)
    }
    docs = documents([(i, "there été") for i in range(num_samples)])
    sampled = piece_sampling.encode(docs, model, alpha).select("piece_ids")
    observed = Counter(map(tuple, sampled.toArrow()[0].to_pylist()))
    assert set(observed) <= set(weights) and len(observed) > 50
    for ids, weight in weights.items():
        expected = num_samples * weight / sum(weights.values())
        assert abs(observed[ids] - expected) <= 4 * math.sqrt(expected) + 3


def test_edge_case_texts_round_trip_with_both_decoders(documents, model, path):
    encoded = piece_sampling.encode(documents(EDGE_CASE_ROWS), model)
    rows = encoded.withColumn(
        "back", piece_sampling.decode_ids("piece_ids", model)
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        row.back == row.text for row in rows
    )
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    assert all(processor.decode(row.piece_ids) == row.text for row in rows if row.text)
    assert {row.text: row.piece_ids for row in rows if not row.text} == {
        None: None,
        "": [],
    }


def test_sampling_depends_on_key_and_seed_but_not_other_rows(documents, model):
    def collect_samples(rows, partitions, seed):
        encoded = piece_sampling.encode(documents(rows, partitions), model, seed=seed)
        return collect_sorted_rows(
            encoded.filter("doc_id BETWEEN 100 AND 199").select("doc_id", "piece_ids")
        )

    rows = [(100 + i, generate_prose(0, 200)) for i in range(10)]
    baseline = collect_samples(rows, 1, seed=0)
    assert baseline == collect_samples(EDGE_CASE_ROWS + rows[::-1], 3, seed=0)
    assert (
        len({tuple(ids) for _, ids in baseline + collect_samples(rows, 1, seed=1)})
        == 20
    )


def test_invalid_ids_decode_to_replacement_characters(spark, model):
    lead_byte_id = int(model.byte_ids[0xC3])
    rows = [([1, 2],), ([0, None, -5, 10**6],), ([lead_byte_id],), (None,)]
    texts = create_local_dataframe(spark, rows, "ids array<int>").select(
        piece_sampling.decode_ids("ids", model)
    )
    assert_rows(texts, [("",), ("\ufffd" * 4,), ("\ufffd",), (None,)])


@pytest.mark.parametrize("rows", [[], [(1, "")]])
def test_encodes_empty_input_and_empty_text(documents, model, rows):
    encoded = piece_sampling.encode(documents(rows), model)
    assert [row.piece_ids for row in encoded.collect()] == [[] for _ in rows]


def test_query_is_lossless(spark, data_dir):
    lossless_flags = (
        queries.sampled_segmentations(spark, data_dir).select("lossless").distinct()
    )
    assert_rows(lossless_flags, [(True,)])

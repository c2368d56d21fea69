"""Test both packers against brute-force placements and reference tokenizer output."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
import tokenizers

from cartweave.llm import cost_packing, queries, token_matrices
from cartweave.llm.token_pieces import SEQUENCE_BITS, Tokenizer, tokenize_and_shard
from cartweave.sources.tables import read_saved_table
from tests.llm.samples import EDGE_CASE_ROWS, generate_prose
from tests.support import collect_sorted_rows

CHARACTERS = "aZ9é\u0301ßΣ漢😀's.,!|<  \n\t\u00a0\u2028\x85\x1c\x00"
ROWS = [
    *EDGE_CASE_ROWS,
    *((100 + i, generate_prose(i, 1 + i * 7 % 150)) for i in range(200)),
    *(
        (300 + i, "".join(random.Random(i).choices(CHARACTERS, k=50)))
        for i in range(200)
    ),
]


def reference_token_ids(path, eos_id, rows):
    model = tokenizers.Tokenizer.from_file(str(path))
    return [
        (i, [*model.encode(t or "", add_special_tokens=False).ids, eos_id])
        for i, t in rows
    ]


def count_token_positions(pieces):
    """Count each ``(doc_id, position, token_id)`` in the given ``(doc_id, start, ids)`` pieces."""
    return Counter(
        (i, *entry) for i, start, ids in pieces for entry in enumerate(ids, start)
    )


def test_assigns_each_piece_to_lowest_cost_sequence_with_capacity():
    cost = cost_packing.CostModel(quadratic=0.25)
    rng = random.Random(0)
    lengths = [rng.randint(1, 64) for _ in range(300)]
    sequences = [[] for _ in range(-(-sum(lengths) // 64))]
    pending = [(-length, item, 0) for item, length in enumerate(lengths)]
    expected = []
    while pending:
        pending.sort()
        neg_length, item, start = pending.pop(0)
        size = min(-neg_length, 64 - min(map(sum, sequences)))
        candidates = [
            n for n, sequence in enumerate(sequences) if sum(sequence) + size <= 64
        ]
        target = min(candidates, key=lambda n: sum(map(cost, sequences[n])))
        expected.append((target, sum(sequences[target]), item, start, size))
        sequences[target].append(size)
        if size < -neg_length:
            pending.append((neg_length + size, item, start + size))
    assert cost_packing.balance_sequences(lengths, 64, cost) == sorted(expected)


def test_selects_sequence_by_attention_cost_not_length():
    def get_last_item_sequence(cost):
        placements = cost_packing.balance_sequences([8, 5, 4, 1], 12, cost)
        return next(sequence for sequence, _, item, _, _ in placements if item == 3)

    assert get_last_item_sequence(cost_packing.CostModel(quadratic=0)) == 0
    assert get_last_item_sequence(cost_packing.CostModel(quadratic=1)) == 1


@pytest.mark.parametrize("width", [1, 7, 64, 100])
def test_segment_tree_finds_best_fit_row(width):
    lengths = np.random.default_rng(width).integers(1, width + 1, 400)
    rows = token_matrices.best_fit_decreasing(lengths, width)
    remaining = {}
    for item in np.argsort(-lengths, kind="stable"):
        best_fit = min(
            (free for free in remaining.values() if free >= lengths[item]),
            default=width,
        )
        assert remaining.get(rows[item], width) == best_fit
        remaining[rows[item]] = best_fit - lengths[item]


def test_placements_are_independent_of_task_count_and_word_cache(
    documents, tokenizer_dir, monkeypatch
):
    def collect_placements(partitions, by_word):
        tokenizer = Tokenizer.load(tokenizer_dir / "word_bpe_49k.json", 2, by_word)
        docs = documents(dict.fromkeys(ROWS), partitions)
        return collect_sorted_rows(
            cost_packing.pack_by_cost(docs, tokenizer, 128, shard_bytes=100_000)
        )

    expected = collect_placements(1, by_word=True)
    monkeypatch.setattr("cartweave.llm.token_pieces.MAX_TASKS", 2)
    assert collect_placements(3, by_word=False) == expected


def test_cost_packing_places_every_token_exactly_once(documents, tokenizer_dir):
    path = tokenizer_dir / "word_bpe_49k.json"
    tokenizer = Tokenizer.load(path, 2, by_word=True)
    packed = cost_packing.pack_by_cost(
        documents(ROWS), tokenizer, 128, shard_bytes=100_000
    )
    pieces = packed.orderBy("offset").collect()
    expected = reference_token_ids(path, 2, ROWS)
    actual = [
        (p["doc_id"], p["start"], np.frombuffer(p["ids"], "<u4").tolist())
        for p in pieces
    ]
    assert count_token_positions(actual) == count_token_positions(
        (i, 0, ids) for i, ids in expected
    )
    assert {(p["doc_id"], p["doc_tokens"]) for p in pieces} == {
        (i, len(x)) for i, x in expected
    }
    sequence_lengths, padding = Counter(), Counter()
    for piece in pieces:
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    for sequence_id, num_tokens in sequence_lengths.items():
        padding[sequence_id >> SEQUENCE_BITS] += 128 - num_tokens
    assert (
        max(sequence_lengths.values()) == 128
        and len(padding) > 1
        and max(padding.values()) < 128
    )


def test_matrices_contain_all_tokens_with_segments_and_positions(
    documents, tokenizer_dir, tmp_path
):
    path = tokenizer_dir / "byte_bpe_50k.json"
    output = tmp_path / "matrices"
    tokenizer = Tokenizer.load(path, 50256, by_word=True)
    token_matrices.write_matrices(
        documents(ROWS), str(output), tokenizer, 128, 7, 100_000
    )

    pieces, num_cells = [], 0
    for table in map(pq.read_table, output.glob("*.parquet")):
        matrices = token_matrices.Matrices.of(table)
        assert (
            matrices.input_ids.shape == matrices.position_ids.shape == (len(table), 128)
        )
        num_cells += matrices.input_ids.size
        rows = zip(table.to_pylist(), matrices.input_ids, matrices.position_ids)
        for row, ids, positions in rows:
            bounds = row["cu_seqlens"]
            assert (bounds[0], bounds[-1]) == (0, row["n_tokens"])
            assert set(ids[bounds[-1] :]) <= {7} and not positions[bounds[-1] :].any()
            for doc_id, start, low, high in zip(
                row["doc_ids"], row["starts"], bounds, bounds[1:]
            ):
                assert start % 128 == 0 and list(positions[low:high]) == list(
                    range(high - low)
                )
                pieces.append((doc_id, start, ids[low:high].tolist()))
    expected = count_token_positions(
        (i, 0, ids) for i, ids in reference_token_ids(path, 50256, ROWS)
    )
    assert (
        count_token_positions(pieces) == expected
        and expected.total() > 0.97 * num_cells
    )


def test_duplicate_rows_are_distributed_across_shards(documents, tokenizer_dir):
    tokenizer = Tokenizer.load(tokenizer_dir / "word_bpe_49k.json", 2, by_word=True)
    pieces = tokenize_and_shard(
        documents([(1, None)] * 2000), tokenizer, 128, shard_bytes=32_000
    )
    sizes = [size for _, size in pieces.groupBy("shard").count().collect()]
    assert sum(sizes) == 2000 and max(sizes) < 700


def test_empty_input_returns_no_sequences(documents, tokenizer_dir, tmp_path):
    tokenizer = Tokenizer.load(tokenizer_dir / "word_bpe_49k.json", 2)
    docs = documents([])
    assert cost_packing.pack_by_cost(docs, tokenizer).collect() == []
    assert (
        token_matrices.write_matrices(docs, str(tmp_path / "none"), tokenizer).collect()
        == []
    )


def test_queries_cover_all_documents(spark, data_dir, tokenizer_dir):
    texts = dict(
        read_saved_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    ids = dict(
        reference_token_ids(tokenizer_dir / "word_bpe_49k.json", 2, texts.items())
    )
    pieces = queries.cost_balanced_sequences(spark, data_dir).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, ids.values()))
    for piece in pieces:
        token_ids = np.array(ids[piece.doc_id][piece.start :][: piece.length], "<u4")
        assert (
            piece.ids_crc32 == zlib.crc32(token_ids)
            and piece.offset + piece.length <= 4096
        )

    segments = defaultdict(dict)
    for row in queries.packed_token_matrices(spark, data_dir).collect():
        parts = np.split(np.frombuffer(row.input_ids, row.dtype), row.cu_seqlens[1:])
        for doc_id, start, part in zip(row.doc_ids, row.starts, parts):
            segments[doc_id][start] = part
    decode = tokenizers.Tokenizer.from_file(
        str(tokenizer_dir / "byte_bpe_50k.json")
    ).decode
    reassembled = {
        i: np.concatenate([parts[s] for s in sorted(parts)])
        for i, parts in segments.items()
    }
    assert {
        doc_id: decode(token_ids[:-1].tolist())
        for doc_id, token_ids in reassembled.items()
    } == texts

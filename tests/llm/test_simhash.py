"""Test SimHash fingerprints and near-duplicate groups against a brute-force pairwise comparison."""

import itertools
import random

import numpy as np
import pytest

from cartweave.llm import gray_index, queries, simhash
from cartweave.sources.tables import read_saved_table, create_local_dataframe
from tests.llm.brute_force import (
    min_component_ids,
    compute_simhash,
    hamming_adjacency_matrix,
)
from tests.llm.samples import EDGE_CASE_ROWS, generate_prose
from tests.support import assert_rows, get_shuffle_columns

ROWS = EDGE_CASE_ROWS + [
    (100 + i, f"{generate_prose(i % 5, 400)} {generate_prose(i, i // 5)}")
    for i in range(60)
]


def signed(code):
    return code - (code >> 63 << 64)


def generate_random_walk_fingerprints(distance, count=1500):
    """Generate short random walks that flip ``distance`` or ``distance + 1`` bits per step."""
    rng = random.Random(distance)
    codes = [0, 2**64 - 1, 2**63]
    while len(codes) < count:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), distance + rng.randint(0, 1))
        )
        codes.append(
            rng.getrandbits(64) if rng.random() < 0.1 else codes[-1] ^ flip_mask
        )
    return sorted(set(codes))


@pytest.mark.parametrize(
    "distance, block_size", [(0, 100), (4, 7), (4, 10_000), (9, 200)]
)
def test_connected_components_match_brute_force(spark, distance, block_size):
    cluster = [
        sum(1 << bit for bit in bits)
        for bits in itertools.combinations(range(0, 64, 6), 3)
    ]
    codes = sorted({*generate_random_walk_fingerprints(distance), *cluster})
    df = create_local_dataframe(
        spark, [(signed(code),) for code in codes], "fingerprint bigint"
    )
    index = {signed(c): i for i, c in enumerate(codes)}
    expected = hamming_adjacency_matrix(codes, distance)
    actual = np.zeros_like(expected)
    for low, high in simhash.hamming_links(df, distance, block_size).collect():
        actual[index[low], index[high]] = actual[index[high], index[low]] = True
    assert min_component_ids(actual, codes) == min_component_ids(expected, codes)


def test_connects_dense_cluster_without_comparing_all_pairs(monkeypatch):
    ranks = np.arange(1 << 16, dtype=np.uint64)
    pair_counts = []
    original = gray_index._within_budget

    def count_comparisons(pairs, *args):
        pair_counts.append(pairs.shape[1])
        return original(pairs, *args)

    monkeypatch.setattr(gray_index, "_within_budget", count_comparisons)
    assert not gray_index.link_codes(
        ranks ^ ranks >> 1, None, gray_index.segment_ends(4, 0)
    ).any()
    assert sum(pair_counts) < 100 * len(ranks)


def test_groups_edge_case_rows_and_near_duplicates(documents):
    codes = [compute_simhash(text) for _, text in ROWS]
    ids = [doc_id for doc_id, _ in ROWS]
    component_ids = min_component_ids(hamming_adjacency_matrix(codes, 4), ids)
    assert len(set(component_ids)) < len(set(codes))
    assert_rows(
        simhash.near_duplicate_groups(documents(ROWS)),
        zip(ids, map(signed, codes), component_ids),
    )


def test_deduplication_keeps_one_row_per_group(documents, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs = documents(ROWS)
    adjacency = hamming_adjacency_matrix([compute_simhash(text) for _, text in ROWS], 4)
    deduplicated = simhash.remove_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    digest_shuffles = [
        set(columns)
        for columns in get_shuffle_columns(deduplicated)
        if "digest" in columns
    ]
    assert (
        sum(
            bool(columns - {"unnamed", "id", "digest", "fingerprint"})
            for columns in digest_shuffles
        )
        == 1
    )
    first_indices = set(min_component_ids(adjacency, range(len(ROWS))))
    assert_rows(
        deduplicated.select("doc_id", "text", "key"),
        [(*ROWS[i], "extra") for i in first_indices],
    )


def test_empty_input_returns_no_rows(documents):
    assert simhash.near_duplicate_groups(documents([])).collect() == []


def test_query_matches_brute_force(spark, data_dir):
    ids, texts = zip(
        *read_saved_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    codes = [compute_simhash(text) for text in texts]
    component_ids = min_component_ids(hamming_adjacency_matrix(codes, 4), ids)
    expected = zip(ids, map("{:016x}".format, codes), component_ids)
    assert_rows(queries.simhash_groups(spark, data_dir), expected)

"""Test the embedding range join against a brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from cartweave.llm import queries, range_join
from cartweave.sources.tables import read_saved_table, create_local_dataframe
from tests.llm.brute_force import min_component_ids
from tests.support import assert_rows

SCHEMA = "vec_id bigint, embedding array<double>, label int"
EDGE_CASE_VECTORS = [
    *[
        (-1, None, 7),
        (-2, [], 7),
        (-3, [0.0, 0.0], 7),
        (-4, [0.0, -0.0], 7),
        (-5, [1.0, None], 7),
    ],
    *[(-6, [math.nan, 1.0], 7), (-7, [math.inf, 1.0], 7), (-8, [1.0, 0.0], None)],
    *[
        (-9, [1.0, 0.0], None),
        (-10, [1.0, 0.0], 7),
        (-10, [1.0, 0.0], 7),
        (-11, [3.0, -0.0], 7),
    ],
    *[
        (-12, [1.0, 0.0, 0.0], 7),
        (None, [4.0, 3.0], 7),
        (None, [0.0, -1.0], 8),
        (None, None, None),
    ],
]


def brute_force_range_join(rows, min_cosine):
    adjacency = np.zeros((len(rows), len(rows)), bool)
    groups = {}
    for index, (_, vector, label) in enumerate(rows):
        values = np.array(vector or [0], float)
        if label is not None and np.isfinite(values).all() and values.any():
            groups.setdefault((label, len(values)), {})[index] = values
    for members in groups.values():
        vectors = np.array(list(members.values()))
        norms = np.linalg.norm(vectors, axis=1)
        cosines = vectors @ vectors.T / np.outer(norms, norms)
        adjacency[np.ix_(list(members), list(members))] = cosines >= min_cosine
    np.fill_diagonal(adjacency, False)
    ids = [row[0] for row in rows]
    component_ids = min_component_ids(adjacency, ids)
    keep_flags = [
        vec_id is not None and vec_id == component_id
        for vec_id, component_id in zip(ids, component_ids)
    ]
    return list(zip(ids, adjacency.sum(axis=1).tolist(), component_ids, keep_flags))


@pytest.mark.parametrize(
    "min_cosine, tile_rows", [(0.93, 40), (0.8, 10_000), (0.995, 10_000)]
)
def test_neighbour_counts_and_components_match_brute_force(
    spark, min_cosine, tile_rows
):
    rng = np.random.default_rng(0)
    scattered = rng.normal(size=(1200, 5)) * rng.uniform(0.1, 9, (1200, 1))
    cluster = scattered[0] / np.linalg.norm(scattered[0]) + rng.normal(
        0, 0.05, (600, 5)
    )
    vectors = np.vstack([scattered, cluster, scattered[[1] * 200]]).tolist()
    rows = [
        (i, vector, int(i % 7 == 0)) for i, vector in enumerate(vectors)
    ] + EDGE_CASE_VECTORS
    df = create_local_dataframe(spark, rows, SCHEMA).selectExpr(
        "*", "1 node", "2 space", "3 kept"
    )
    actual = range_join.near_duplicate_vectors(df, min_cosine, tile_rows=tile_rows)
    assert_rows(actual, brute_force_range_join(rows, min_cosine))


@pytest.mark.parametrize("size", [2, 64, 4096])
def test_cosines_near_threshold_are_classified_correctly(size):
    rng = np.random.default_rng(size)
    axes = np.linalg.qr(rng.normal(size=(size, 2)))[0].T
    cosines = 0.93 + rng.choice([-1e-7, -1e-12, 1e-12, 1e-7], 400)
    vectors = np.vstack(
        [axes[0], np.column_stack([cosines, np.sqrt(1 - cosines**2)]) @ axes]
    )
    vectors *= rng.uniform(0.1, 9, (len(vectors), 1))
    ((_, matches),) = range_join.find_similar_pairs(
        vectors, np.arange(len(vectors)) > 0, 0.93
    )
    assert (matches - 1).tolist() == np.flatnonzero(cosines > 0.93).tolist()


def test_empty_input_returns_no_rows(spark):
    assert (
        range_join.near_duplicate_vectors(
            create_local_dataframe(spark, [], SCHEMA)
        ).collect()
        == []
    )


def test_query_matches_brute_force(spark, data_dir):
    embeddings = read_saved_table(spark, data_dir, "embeddings").select(
        "vec_id", "embedding", "label"
    )
    assert_rows(
        queries.embedding_groups(spark, data_dir),
        brute_force_range_join(embeddings.collect(), 0.93),
    )

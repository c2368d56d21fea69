"""Find near-duplicate embeddings with an exact range join (Das Sarma, He and Chaudhuri, 2014).

A cosine threshold is equivalent to a Euclidean radius between unit vectors. Each vector is assigned
to the Voronoi cell of its nearest pivot, where it is ``resident``, and replicated to cells whose
boundary is within that radius, so cells can be joined independently. Vectors within half the radius
of a pivot form the cell's core. They all match each other by the triangle inequality, so dense
clusters of near-duplicates in a core need no pairwise comparison.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartweave.functions.kernels import to_matrix
from cartweave.functions.numbers import (
    DEFAULT_SEED,
    ceil_div,
    hash_bucket,
    seeded_uniform,
)
from cartweave.graph.kernels import merge_components
from cartweave.graph.partitions import find_component_roots
from cartweave.operators.joins import join_lookup
from cartweave.workspace import materialize

TILE_ROWS = 16_384

# Safety margin on bounds, so that floating-point error never causes a missed or false link.
_TOLERANCE = 1e-9
_BLOCK_CELLS = 1 << 21
_SLICE_CELLS = 1 << 19
_CELL_KEY = ["space", "cell", "core"]


def near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.93,
    max_pivots: int = 1000,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the component's minimum id) and ``kept`` for
    each input row.

    Rows are linked if their labels are equal and their cosine similarity, in double precision, is
    at least ``min_cosine`` (inclusive). A row has no links if its label is null, or its vector is
    null, empty, zero, or contains a null or non-finite value. Vectors of different dimensions are
    never linked. Duplicate rows count as separate vectors and link to each other. A row with a
    null id can be linked, but never supplies the component id and is not kept. Empty input gives
    empty output, and other columns are ignored.

    Up to about ``max_pivots`` pivots are sampled per label, and a task compares at most about
    ``tile_rows`` by ``tile_rows`` vectors. Neither setting affects the result.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must be from -1 to 1")
    is_valid = F.expr(
        "label IS NOT NULL AND exists(embedding, x -> x <> 0) "
        "AND forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    ).eqNullSafe(True)
    space = F.struct("label", F.size("embedding").alias("size")).alias("space")
    vec_id = F.col("vec_id").cast("bigint").alias("vec_id")
    valid_df = embeddings.filter(is_valid).select(vec_id, space, "embedding")
    # Collapse exact duplicates into one node, and materialize to keep the generated ids stable.
    nodes_df = materialize(
        valid_df.groupBy("space", "embedding")
        .agg(F.min("vec_id").alias("least_id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )

    assigned_df = materialize(_assign_cells(nodes_df, min_cosine, max_pivots))
    links_df = materialize(
        _join_cells(assigned_df, min_cosine, tile_rows).union(_link_cores(assigned_df))
    )
    degrees_df = links_df.groupBy("node").agg(F.sum("links").alias("links"))
    roots_df = find_component_roots(
        links_df.filter("node <> leader").select("node", "leader")
    )
    linked_df = nodes_df.join(degrees_df.join(roots_df, "node"), "node", "left")
    linked_df = linked_df.withColumn("root", F.coalesce("root", "node"))
    component_ids_df = linked_df.groupBy("root").agg(
        F.min("least_id").alias("component_id")
    )

    n_links = (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    joined_df = join_lookup(
        valid_df,
        join_lookup(linked_df, component_ids_df, "root"),
        ["space", "embedding"],
    )
    invalid_df = (
        embeddings.filter(~is_valid)
        .select(vec_id)
        .selectExpr("*", "0", "vec_id AS component_id")
    )
    result_df = joined_df.select("vec_id", n_links, "component_id").union(invalid_df)
    return result_df.withColumn(
        "kept", F.expr("coalesce(vec_id = component_id, false)")
    )


def find_similar_pairs(
    vectors: np.ndarray, is_probe: np.ndarray, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (row, probe) indices with similarity of at least ``min_cosine``, in bounded blocks.

    A single-precision prefilter, which is several times faster, discards rows that miss the
    threshold for every probe by more than its rounding error. The remaining candidates are
    verified in double precision.
    """
    row_idx = np.flatnonzero(~is_probe)
    probe_idx = np.flatnonzero(is_probe)
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    unit_f32 = (vectors / norms[:, None]).astype(np.float32)
    threshold_f32 = np.float32(min_cosine - (vectors.shape[1] + 4) * 2.0**-23)
    probes_f32 = unit_f32[probe_idx].T
    block_size = _BLOCK_CELLS // (len(probe_idx) + 1) + 1
    for block in np.split(row_idx, range(block_size, len(row_idx), block_size)):
        is_candidate = unit_f32[block] @ probes_f32 >= threshold_f32
        left = block[is_candidate.any(axis=1)]
        right = probe_idx[is_candidate.any(axis=0)]
        cosines = vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
        left_matches, right_matches = np.nonzero(cosines >= min_cosine)
        yield left[left_matches], right[right_matches]


def _assign_cells(nodes_df: DataFrame, min_cosine: float, max_pivots: int) -> DataFrame:
    """Return one row for each cell that a node is ``resident`` in or replicated to."""
    n_nodes = F.count("*")
    sample_score = seeded_uniform(DEFAULT_SEED, "embedding")
    target_pivots = F.least(F.ceil(F.sqrt(n_nodes) / 8) + 2, F.lit(max_pivots))
    spaces_df = nodes_df.groupBy("space").agg(
        F.greatest(target_pivots / n_nodes, F.min(sample_score)).alias("pivot_share"),
        # Split each space into slices to bound the vector-pivot comparisons per task.
        ceil_div(n_nodes * target_pivots, _SLICE_CELLS).alias("slices"),
    )
    sampled_df = materialize(
        join_lookup(nodes_df, spaces_df, "space").filter(
            sample_score <= F.col("pivot_share")
        )
    )
    pivots_df = sampled_df.select(
        "space", "node", "embedding", _explode_range("slices").alias("slice")
    )
    members_df = nodes_df.drop("least_id")
    sliced_df = join_lookup(members_df, spaces_df, "space").select(
        *members_df.columns,
        hash_bucket(F.col("slices"), "node").cast("bigint").alias("slice"),
    )
    schema = members_df.selectExpr(
        "*", "0L cell", "true core", "true resident"
    ).schema.toNullable()
    cogrouped = sliced_df.groupBy("space", "slice").cogroup(
        pivots_df.groupBy("space", "slice")
    )
    return cogrouped.applyInArrow(
        lambda left, right: _assign_slice_to_cells(min_cosine, left, right), schema
    )


def _assign_slice_to_cells(
    min_cosine: float, members: pa.Table, sampled_pivots: pa.Table
) -> pa.Table:
    radius = math.sqrt(2 - 2 * min_cosine)
    pivots = _l2_normalise(sampled_pivots.sort_by("node")["embedding"])
    # Drop pivots close to an earlier one, which would split a near-duplicate cluster across cells.
    pivots = pivots[
        ~np.tril(pivots @ pivots.T >= min_cosine - _TOLERANCE, -1).any(axis=1)
    ]
    cosines = _l2_normalise(members["embedding"]) @ pivots.T
    home_cells = cosines.argmax(axis=1)
    max_cosines = cosines.max(axis=1)

    # A vector is (max cosine - cosine) / |p - q| from the boundary between pivots p and q, and at
    # least as far from any point beyond it. Each pair of cells replicates in one direction only.
    pivot_distances = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 0) + _TOLERANCE)
    source, target = np.indices(pivot_distances.shape)
    can_replicate = (source != target) & (
        (source < target) == ((source + target) % 2 == 0)
    )
    max_cosine_gap = np.where(
        can_replicate, radius * pivot_distances + _TOLERANCE, -1.0
    )
    replica_idx, replica_cells = np.nonzero(
        max_cosines[:, None] - cosines <= max_cosine_gap[home_cells]
    )

    in_core = max_cosines >= _distance_to_cosine(radius / 2) + _TOLERANCE
    non_core_idx = np.flatnonzero(~in_core)
    probe_idx = np.append(replica_idx, non_core_idx)
    probe_cells = np.append(replica_cells, home_cells[non_core_idx])
    near_core = (
        cosines[probe_idx, probe_cells]
        >= _distance_to_cosine(1.5 * radius) - _TOLERANCE
    )

    resident_idx = np.arange(len(members))
    row_idx = np.concatenate([resident_idx, replica_idx, probe_idx[near_core]])
    assignments = {
        "cell": np.concatenate([home_cells, replica_cells, probe_cells[near_core]]),
        "core": np.concatenate(
            [in_core, np.zeros(len(replica_idx), bool), near_core[near_core]]
        ),
        "resident": np.arange(len(row_idx)) < len(members),
    }
    assigned_rows = members.drop_columns("slice").take(row_idx)
    return pa.table(
        {**dict(zip(assigned_rows.column_names, assigned_rows.columns)), **assignments}
    )


def _join_cells(assigned_df: DataFrame, min_cosine: float, tile_rows: int) -> DataFrame:
    """Compare each cell's resident vectors with its probes, in a grid of bounded-size tiles.

    The probes are the replicated vectors and, outside a core, the resident vectors themselves.
    """
    is_probe = ~(F.col("resident") & F.col("core"))
    grids_df = assigned_df.groupBy(*_CELL_KEY).agg(
        ceil_div(F.count_if("resident"), tile_rows).alias("height"),
        ceil_div(F.count_if(is_probe), tile_rows).alias("width"),
    )
    with_grid_df = join_lookup(
        assigned_df, grids_df.filter("height > 0 AND width > 0"), _CELL_KEY
    )
    grid_row, grid_col = (
        hash_bucket(F.col(dim), "node").cast("bigint") for dim in ("height", "width")
    )
    base_cols = [*_CELL_KEY, "node", "copies", "embedding", "resident"]
    residents_df = with_grid_df.filter("resident").select(
        *base_cols, F.lit(False), grid_row, _explode_range("width")
    )
    probes_df = with_grid_df.filter(is_probe).select(
        *base_cols, F.lit(True), _explode_range("height"), grid_col
    )
    tiles_df = residents_df.union(probes_df).toDF(*base_cols, "probe", "row", "column")
    return tiles_df.groupBy(*_CELL_KEY, "row", "column").applyInArrow(
        lambda tile: _join_tile(min_cosine, tile),
        "node bigint, links bigint, leader bigint",
    )


def _join_tile(min_cosine: float, tile: pa.Table) -> pa.Table:
    """Return each linked row's link count and component representative within the tile."""
    node_ids, copies, is_resident, is_probe = (
        np.asarray(tile[name]) for name in ("node", "copies", "resident", "probe")
    )
    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for row_idx, probe_idx in find_similar_pairs(
        _rescale_vectors(tile["embedding"]), is_probe, min_cosine
    ):
        # A pair of resident vectors appears twice, with each as the probe, so count it only once.
        pairs = np.array([row_idx, probe_idx])[
            :, ~is_resident[probe_idx] | (node_ids[row_idx] < node_ids[probe_idx])
        ]
        np.add.at(link_counts, pairs.ravel(), copies[pairs[::-1].ravel()])
        roots = merge_components(roots, pairs)
    has_links = link_counts > 0
    return pa.table(
        {
            "node": node_ids[has_links],
            "links": link_counts[has_links],
            "leader": node_ids[roots[has_links]],
        }
    )


def _link_cores(assigned_df: DataFrame) -> DataFrame:
    core_df = assigned_df.filter("core AND resident").drop("embedding")
    totals_df = core_df.groupBy(*_CELL_KEY).agg(
        F.sum("copies").alias("total"), F.min("node").alias("leader")
    )
    links_df = join_lookup(core_df, totals_df, _CELL_KEY).withColumn(
        "links", F.col("total") - F.col("copies")
    )
    return links_df.filter("links > 0").select("node", "links", "leader")


def _explode_range(count_col: str) -> Column:
    return F.explode(
        F.sequence(F.lit(0).cast("bigint"), F.col(count_col).cast("bigint") - 1)
    )


def _distance_to_cosine(distance: float) -> float:
    return 1 - distance**2 / 2


def _rescale_vectors(embeddings: pa.ChunkedArray) -> np.ndarray:
    """Scale vectors by powers of two, preserving cosines, so norms don't overflow or underflow."""
    vectors = to_matrix(embeddings)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalise(embeddings: pa.ChunkedArray) -> np.ndarray:
    vectors = _rescale_vectors(embeddings)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)

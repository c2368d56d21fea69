"""K-core filtering of the bipartite user-item rating graph."""

from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartweave.functions.numbers import ceil_div, hash_bucket
from cartweave.graph.kernels import peel_locally
from cartweave.graph.partitions import find_component_roots
from cartweave.operators import sharding
from cartweave.operators.joins import join_lookup
from cartweave.operators.ratings import (
    USER_ITEM_KEYS,
    explode_user_item_ids,
    filter_valid_ratings,
)
from cartweave.workspace import delete_materialized, materialize, materialize_step

# Most rating matrices converge within this many passes. Later passes also cascade removals.
SIMPLE_PRUNING_PASSES = 5

_SIDES = ("user", "item")
_NODE_KEY = ["side", "id"]


def compute_k_core(ratings: DataFrame, min_partners: int = 5) -> DataFrame:
    """Return the largest subgraph in which every user and item has degree >= ``min_partners``.

    Low-degree users and items are pruned until none remain. The rating matrix cells (user-item
    pairs) are materialized once; each pass only decrements a degree table by the pruned nodes'
    edges. Multiple ratings for the same pair are averaged.
    """
    cells = materialize(
        filter_valid_ratings(ratings)
        .groupBy(*USER_ITEM_KEYS)
        .agg(F.avg("rating").alias("rating"))
    )
    endpoints = cells.select(explode_user_item_ids())
    active_nodes = materialize(
        endpoints.groupBy(*_NODE_KEY).agg(F.count("*").alias("degree"))
    )
    for finished_passes in count():
        if active_nodes.filter(F.col("degree") < min_partners).isEmpty():
            break
        prune = partial(
            _prune_low_degree_nodes, active_nodes, cells, min_partners, finished_passes
        )
        active_nodes, previous_nodes = (
            materialize_step(ratings.sparkSession, prune),
            active_nodes,
        )
        delete_materialized(previous_nodes)
    for side in _SIDES:
        cells = join_lookup(
            cells, _select_side(active_nodes, side), f"{side}_id", "left_semi"
        )
    return cells


def _prune_low_degree_nodes(
    alive: DataFrame, cells: DataFrame, min_partners: int, finished_passes: int
) -> DataFrame:
    """Remove nodes with degree below ``min_partners`` and decrement their neighbours' degrees."""
    pruned = alive.filter(F.col("degree") < min_partners).select(*_NODE_KEY)
    if finished_passes >= SIMPLE_PRUNING_PASSES:
        # Raise the threshold each pass, since longer cascades can remove higher-degree nodes.
        candidates = alive.filter(
            F.col("degree")
            < min_partners * (2 + finished_passes - SIMPLE_PRUNING_PASSES)
        )
        pruned = pruned.union(
            _find_cascading_removals(cells, candidates, min_partners)
        ).distinct()
    pruned = materialize(pruned)
    user_edges, item_edges = (
        join_lookup(cells, _select_side(pruned, side), f"{side}_id", "left_semi")
        for side in _SIDES
    )
    affected_items = user_edges.selectExpr("'item' AS side", "item_id AS id")
    decrements = (
        affected_items.union(item_edges.selectExpr("'user'", "user_id"))
        .groupBy(*_NODE_KEY)
        .count()
    )
    remaining = alive.join(pruned, _NODE_KEY, "left_anti").join(
        decrements, _NODE_KEY, "left"
    )
    return remaining.selectExpr(*_NODE_KEY, "degree - coalesce(count, 0) AS degree")


def _find_cascading_removals(
    cells: DataFrame, candidates: DataFrame, min_partners: int
) -> DataFrame:
    """Find the nodes removed by pruning each connected component of ``candidates`` in one task.

    Oversized components are split across tasks. Each task then sees only some of a node's degree
    decrements, so it still never removes a node that belongs to the k-core.
    """
    for side in _SIDES:
        cells = join_lookup(cells, _select_side(candidates, side), f"{side}_id")
    prefixed_ids = {
        side: F.concat(F.lit(side), F.col(f"{side}_id").cast("string"))
        for side in _SIDES
    }
    subgraph = materialize(cells.drop("rating").withColumns(prefixed_ids))
    with_roots = join_lookup(
        subgraph,
        find_component_roots(subgraph.select(*_SIDES)).toDF("user", "root"),
        "user",
    )
    num_buckets = ceil_div(F.count("*"), sharding.MAX_TASK_ROWS)
    bucket_counts = with_roots.groupBy("root").agg(num_buckets.alias("parts"))
    num_partitions = sharding.estimate_task_count(
        cells.sparkSession, subgraph.count(), at_least=1
    )
    salt = hash_bucket(F.col("parts"), "user")
    partitioned = join_lookup(with_roots, bucket_counts, "root").repartition(
        num_partitions, "root", salt
    )
    return partitioned.select(*USER_ITEM_KEYS, "user_degree", "item_degree").mapInArrow(
        partial(peel_locally, min_degree=min_partners),
        candidates.select(*_NODE_KEY).schema,
    )


def _select_side(nodes: DataFrame, side: str) -> DataFrame:
    column_mapping = {"id": f"{side}_id", "degree": f"{side}_degree"}
    return (
        nodes.filter(F.col("side") == side)
        .drop("side")
        .withColumnsRenamed(column_mapping)
    )

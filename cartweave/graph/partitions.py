"""Connected components and community detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartweave.graph.edges import (
    message_passing,
    neighbor_edges,
    encode_node_ids,
    undirected_pairs,
)
from cartweave.graph.kernels import local_leaders
from cartweave.operators.dictionary import with_key
from cartweave.operators.joins import join_lookup
from cartweave.operators.sharding import estimate_task_count
from cartweave.workspace import delete_materialized, materialize


def find_component_roots(links: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to the ``root`` of its connected component.

    Each iteration contracts the components within each partition, and the next processes only
    those that overlap across partitions. Leaders are chosen with a new hash seed each iteration,
    so even a long path shrinks by a constant factor each time (Bögeholz, Brand and Todor, 2020).
    """
    pairs, leader_mappings = materialize(links.toDF("low", "high")), []
    candidate_schema = pairs.selectExpr(
        "low node", "high offered", "0L draw"
    ).schema.toNullable()
    edge_count = pairs.count()
    while edge_count or not leader_mappings:
        hash_cols = [
            F.xxhash64(F.lit(len(leader_mappings)), name).alias(f"{name}_draw")
            for name in pairs.columns
        ]
        # Once few edges remain, a single task can merge them in one iteration.
        num_partitions = estimate_task_count(
            pairs.sparkSession, edge_count, at_least=1 if leader_mappings else 2
        )
        candidates = materialize(
            pairs.repartition(num_partitions)
            .select("*", *hash_cols)
            .mapInArrow(local_leaders, candidate_schema)
        )
        delete_materialized(pairs)
        if num_partitions == 1:
            leader_mappings.append(candidates.selectExpr("node", "offered AS leader"))
            break
        leaders = candidates.groupBy("node").agg(
            F.expr("min(struct(draw, offered)).offered AS leader")
        )
        leader_mappings.append(leaders)
        overlaps = join_lookup(candidates, leaders, "node").select("offered", "leader")
        pairs = materialize(undirected_pairs(overlaps))
        edge_count = pairs.count()

    # Resolve the mappings in reverse, starting with the smallest, so each table is joined once.
    *earlier_mappings, roots = leader_mappings
    for leaders in reversed(earlier_mappings):
        resolved = join_lookup(leaders, roots.toDF("leader", "root"), "leader", "left")
        roots = resolved.select("node", F.coalesce("root", "leader").alias("leader"))
    return materialize(roots.toDF("node", "root"))


def connected_components(links: DataFrame) -> DataFrame:
    """Return each linked product's ``component`` (the component's minimum ASIN) and its size."""
    roots = find_component_roots(links).toDF("asin", "root")
    components = roots.groupBy("root").agg(
        F.min("asin").alias("component"), F.count("*").alias("component_size")
    )
    return join_lookup(roots, components, "root").drop("root")


def detect_communities(links: DataFrame, iterations: int = 10) -> DataFrame:
    """Return each product's ``community`` and its size, using synchronous label propagation.

    In each iteration a product takes the most frequent label among itself and its neighbours,
    breaking ties by the smallest label (Raghavan, Albert and Kumara, 2007).
    """
    ids, links = encode_node_ids(links)
    neighbors = neighbor_edges(undirected_pairs(links)).toDF("source", "target")
    labels = neighbors.selectExpr("source", "source AS label").distinct()
    with message_passing(
        neighbors.union(labels), ids.count(), _most_frequent_label
    ) as propagate:
        for _ in range(iterations):
            labels, previous_labels = propagate(labels), labels
            delete_materialized(previous_labels)
    sizes = labels.groupBy("label").agg(F.count("*").alias("community_size"))
    communities = with_key(sizes, ids, "label", "community")
    members = with_key(labels, ids, "source", "asin")
    return join_lookup(members, communities, "label").select(
        "asin", "community", "community_size"
    )


def _most_frequent_label(votes: DataFrame) -> DataFrame:
    label_counts = votes.groupBy(F.col("target").alias("source"), "label").count()
    return label_counts.groupBy("source").agg(
        F.expr("min(struct(-count, label)).label AS label")
    )

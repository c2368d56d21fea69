"""Graph statistics computed in a fixed number of passes. Links must be deduplicated."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartweave.functions.text import MISSING
from cartweave.graph.edges import neighbor_edges, undirected_pairs, remove_self_links
from cartweave.operators.joins import join_lookup
from cartweave.workspace import materialize


def degree_distribution(links: DataFrame) -> DataFrame:
    """Count products by ``in`` and ``out`` degree, with the share at or above each degree."""
    endpoints = links.select(
        F.posexplode(F.array("source_asin", "target_asin")).alias("end", "asin")
    )
    histogram = (
        endpoints.groupBy("asin")
        .agg(
            F.expr("map('out', count_if(end = 0), 'in', count_if(end = 1))").alias(
                "degrees"
            )
        )
        .select(F.explode("degrees").alias("direction", "degree"))
        .groupBy("direction", "degree")
        .agg(F.count("*").alias("products"))
    )
    # A graph with m links has at most sqrt(2m) + 1 distinct degrees, so these windows stay small.
    window = Window.partitionBy("direction")
    cumulative_count = F.sum("products").over(window.orderBy(F.desc("degree")))
    return histogram.withColumn(
        "share_at_least", cumulative_count / F.sum("products").over(window)
    )


def group_link_matrix(links: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count total and mutual links per product group pair, with each pair's share of its source."""
    links = materialize(remove_self_links(links))
    reversed_links = links.toDF("target_asin", "source_asin").withColumn(
        "mutual", F.lit(True)
    )
    enriched = links.join(reversed_links, ["source_asin", "target_asin"], "left")

    groups = catalog.select("asin", "product_group")
    for side in ("source", "target"):
        enriched = join_lookup(
            enriched,
            groups.toDF(f"{side}_asin", f"{side}_group"),
            f"{side}_asin",
            "left",
        )
    return (
        enriched.fillna(MISSING, ["source_group", "target_group"])
        .groupBy("source_group", "target_group")
        .agg(F.count("*").alias("links"), F.count("mutual").alias("mutual_links"))
        .withColumn(
            "share", F.expr("links / sum(links) OVER (PARTITION BY source_group)")
        )
    )


def triangles(links: DataFrame) -> DataFrame:
    """Compute each product's ``neighbors`` and ``triangles`` counts and clustering coefficient.

    Each edge is stored only in the adjacency list of its lower-degree endpoint. This limits lists
    to sqrt(2m) entries and leaves the highest-degree node's list empty. Each triangle is found
    once, by intersecting the lists of an edge's endpoints (Schank and Wagner, 2005).
    """
    pairs = materialize(undirected_pairs(links))
    degrees = materialize(neighbor_edges(pairs).groupBy("node").count())
    for side in ("low", "high"):
        pairs = join_lookup(pairs, degrees.toDF(side, f"{side}_degree"), side)
    adjacency = materialize(
        pairs.groupBy(
            F.expr("if(low_degree <= high_degree, low, high)").alias("node")
        ).agg(
            F.expr("collect_list(if(low_degree <= high_degree, high, low))").alias(
                "later"
            )
        )
    )

    edges = adjacency.withColumn("neighbor", F.explode("later"))
    triangle_rows = join_lookup(
        edges, adjacency.toDF("neighbor", "neighbor_later"), "neighbor"
    ).select(
        "node",
        "neighbor",
        F.explode(F.array_intersect("later", "neighbor_later")).alias("third"),
    )
    triangle_nodes = triangle_rows.select(
        F.explode(F.array("node", "neighbor", "third")).alias("asin")
    )
    triangle_counts = triangle_nodes.groupBy("asin").agg(
        F.count("*").alias("triangles")
    )
    clustering = F.expr(
        "if(neighbors > 1, 2 * triangles / neighbors / (neighbors - 1), 0D)"
    )
    return (
        degrees.toDF("asin", "neighbors")
        .join(triangle_counts, "asin", "left")
        .fillna(0, ["triangles"])
        .withColumn("clustering", clustering)
    )

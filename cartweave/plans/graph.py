"""Queries on the crawl feed's product link graph."""

from pyspark.sql import DataFrame, SparkSession

from cartweave.graph import partitions, structure, walks
from cartweave.operators import neighbors
from cartweave.plans.inputs import FEED_CTES, feed_catalog, read_feed_links

_GRAPH_CTES = f"""{FEED_CTES},
nodes AS (SELECT source AS asin FROM links UNION SELECT target FROM links),
steps AS (FROM links WHERE source <> target),
adjacent AS (SELECT source AS a, target AS b FROM steps UNION SELECT target, source FROM steps)"""


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the in-degree and out-degree distributions of the link graph."""
    return structure.degree_distribution(read_feed_links(spark, data_dir))


DEGREE_DISTRIBUTION_SQL = f"""
WITH {_GRAPH_CTES},
degrees AS (
  SELECT 'out' AS direction, count(source) AS degree
  FROM nodes LEFT JOIN links ON source = asin GROUP BY asin
  UNION ALL
  SELECT 'in', count(target) FROM nodes LEFT JOIN links ON target = asin GROUP BY asin)
SELECT DISTINCT direction, degree, count(*) OVER (PARTITION BY direction, degree) AS products,
  cume_dist() OVER (PARTITION BY direction ORDER BY degree DESC) AS share_at_least
FROM degrees
"""


def group_link_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and reciprocal links between product groups to measure cross-selling."""
    return structure.group_link_matrix(
        read_feed_links(spark, data_dir), feed_catalog(spark, data_dir)
    )


GROUP_LINKS_SQL = f"""
WITH {_GRAPH_CTES},
counted AS (
  SELECT coalesce(s.product_group, 'N/A') AS source_group,
    coalesce(t.product_group, 'N/A') AS target_group,
    count(*) AS links, count(back.source) AS mutual_links
  FROM steps
  LEFT JOIN feed_catalog s ON s.asin = steps.source
  LEFT JOIN feed_catalog t ON t.asin = steps.target
  LEFT JOIN steps back ON back.source = steps.target AND back.target = steps.source
  GROUP BY ALL)
SELECT *, links / sum(links) OVER (PARTITION BY source_group) AS share FROM counted
"""


def two_hop_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend each product's top ten two-hop neighbors by path count, excluding direct links."""
    return neighbors.find_two_hop_neighbors(read_feed_links(spark, data_dir))


TWO_HOP_SQL = f"""
WITH {_GRAPH_CTES},
reached AS (
  SELECT x.source, y.target, count(*) AS paths
  FROM steps x JOIN steps y ON y.source = x.target WHERE x.source <> y.target GROUP BY ALL)
SELECT source AS asin,
  row_number() OVER (PARTITION BY source ORDER BY paths DESC, target)::INTEGER AS rank,
  target AS rec_asin, paths
FROM reached ANTI JOIN steps USING (source, target) QUALIFY rank <= 10
"""


def link_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's triangle count and local clustering coefficient."""
    return structure.triangles(read_feed_links(spark, data_dir))


TRIANGLES_SQL = f"""
WITH {_GRAPH_CTES},
closed AS (
  SELECT x.a, count(*) AS found
  FROM adjacent x JOIN adjacent y ON y.a = x.a AND x.b < y.b
  JOIN adjacent z ON z.a = x.b AND z.b = y.b GROUP BY ALL)
SELECT a AS asin, neighbors, coalesce(found, 0) AS triangles,
  if(neighbors = 1, 0, 2 * triangles / (neighbors * (neighbors - 1))) AS clustering
FROM (SELECT a, count(*) AS neighbors FROM adjacent GROUP BY a) LEFT JOIN closed USING (a)
"""


def link_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components. A link-trained model's scores are meaningless across them."""
    return partitions.connected_components(read_feed_links(spark, data_dir))


def link_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect product communities with ten iterations of label propagation."""
    return partitions.detect_communities(read_feed_links(spark, data_dir))


COMMUNITIES_SQL = f"""
WITH RECURSIVE {_GRAPH_CTES},
voters AS (FROM adjacent UNION SELECT a, a FROM adjacent),
labels(asin, label, iteration) AS (
  SELECT DISTINCT a, a, 0 FROM adjacent
  UNION ALL
  SELECT b, label, iteration + 1 FROM labels JOIN voters ON a = asin WHERE iteration < 10
  GROUP BY b, label, iteration
  QUALIFY row_number() OVER (PARTITION BY b ORDER BY count(*) DESC, label) = 1)
SELECT asin, label AS community, count(*) OVER (PARTITION BY label) AS community_size
FROM labels WHERE iteration = 10
"""


def link_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank as a popularity prior for recommendations."""
    return walks.pagerank(read_feed_links(spark, data_dir))


def random_walk_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the most likely endpoints of a random walk from each product."""
    return walks.random_walk_end_probabilities(read_feed_links(spark, data_dir))

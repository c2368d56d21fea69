"""Queries that build, split, profile and filter rating matrices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartweave.graph.core import compute_k_core
from cartweave.operators import baskets, feed, ratings
from cartweave.plans.inputs import BASKET_CTES, FEED_CTES
from cartweave.sources.tables import read_table, write_table
from cartweave.workspace import resolve_output_folder


def link_frequency_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an implicit rating for each link from its frequency in the crawl feed."""
    return feed.compute_link_frequencies(read_table(spark, data_dir, "product_records"))


LINK_FREQUENCIES_SQL = f"""
WITH {FEED_CTES},
mentions AS (
  SELECT *, unnest(similar_asins) AS target_asin
  FROM (SELECT *, count(*) OVER (PARTITION BY asin) AS visit_count FROM visits))
SELECT asin AS source_asin, target_asin, count(*)::DOUBLE AS rating,
  count(DISTINCT record_id) / max(visit_count) AS visit_share,
  min(crawled_at) AS first_seen, max(crawled_at) AS last_seen
FROM mentions WHERE target_asin <> '' GROUP BY ALL
"""


def copurchase_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write item-item ratings, defined as the number of orders containing both products."""
    basket_lines = baskets.basket_lines(read_table(spark, data_dir, "purchases"))
    folder = resolve_output_folder(spark, output_dir)
    return write_table(baskets.pair_ratings(basket_lines), folder, "copurchase_ratings")


COPURCHASE_RATINGS_SQL = f"""
WITH {BASKET_CTES}
SELECT a AS source_asin, b AS target_asin, together::DOUBLE AS rating FROM pairs
"""


def customer_item_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer-product rating matrix from orders and line items."""
    orders = read_table(spark, data_dir, "orders")
    return ratings.build_order_ratings(orders, read_table(spark, data_dir, "lineitem"))


CUSTOMER_ITEM_RATINGS_SQL = """
SELECT o_custkey AS user_id, l_partkey AS item_id, count(*)::DOUBLE AS rating,
  count(DISTINCT o_orderkey) AS order_count
FROM orders JOIN lineitem ON l_orderkey = o_orderkey
WHERE o_custkey IS NOT NULL AND l_partkey IS NOT NULL GROUP BY ALL
"""


def train_test_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a deterministic 80/20 train/test split and return each user-item pair's assignment."""
    split_ratings = ratings.with_split(read_table(spark, data_dir, "ratings"))
    folder = resolve_output_folder(spark, output_dir)
    for split in (ratings.TRAIN, ratings.TEST):
        write_table(ratings.filter_split(split_ratings, split), folder, split)
    pairs = split_ratings.groupBy(*ratings.USER_ITEM_KEYS, "split").agg(
        F.count("*").alias("row_count")
    )
    return pairs.select(*ratings.USER_ITEM_KEYS, "row_count", "split")


def ratings_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the rating matrix's size, density, and user and item degree distributions."""
    return ratings.profile_ratings(read_table(spark, data_dir, "ratings"))


RATINGS_PROFILE_SQL = """
WITH cells AS (SELECT DISTINCT user_id, item_id FROM ratings WHERE isfinite(rating)),
degrees AS (
  SELECT 'user' AS side, count(*) AS degree FROM cells GROUP BY user_id
  UNION ALL
  SELECT 'item', count(*) FROM cells GROUP BY item_id)
SELECT side, count(*) AS id_count, count(*) FILTER (degree = 1) AS single_cell_ids,
  list(degree ORDER BY degree)[(count(*) + 1) // 2] AS median_degree,
  list(degree ORDER BY degree)[(99 * count(*) + 99) // 100] AS p99_degree,
  max(degree) AS max_degree, sum(degree)::BIGINT AS cells,
  (SELECT count(*) / count(DISTINCT user_id) / count(DISTINCT item_id) FROM cells) AS density,
  (SELECT count(*) FROM ratings WHERE isfinite(rating) IS NOT true) AS unusable_rows
FROM degrees GROUP BY side
"""


def dense_core_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating matrix's 5-core, where every user and item has degree five or more."""
    return compute_k_core(read_table(spark, data_dir, "ratings"))


DENSE_CORE_SQL = """
WITH RECURSIVE peeled(user_id, item_id, rating, settled) AS (
  SELECT user_id, item_id, avg(rating), false FROM ratings WHERE isfinite(rating) GROUP BY 1, 2
  UNION ALL
  SELECT user_id, item_id, rating, bool_and(dense) OVER ()
  FROM (
    SELECT *, count(*) OVER (PARTITION BY user_id) >= 5
      AND count(*) OVER (PARTITION BY item_id) >= 5 AS dense
    FROM peeled WHERE NOT settled)
  QUALIFY dense)
SELECT user_id, item_id, rating FROM peeled WHERE settled
"""

"""Market basket and purchase history queries that do not require a trained model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartweave.operators import audiences, baskets, follow_through, neighbors
from cartweave.plans.inputs import BASKET_CTES, FEED_CTES, read_feed_links
from cartweave.sources.tables import read_table, write_table
from cartweave.workspace import resolve_output_folder


def also_bought(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's top ten co-purchases by Jaccard similarity, to limit popularity bias."""
    return baskets.also_bought(
        baskets.basket_lines(read_table(spark, data_dir, "purchases"))
    )


ALSO_BOUGHT_SQL = f"""
WITH {BASKET_CTES},
partners AS (
  SELECT a AS asin, b AS rec_asin, together,
    together / (x.baskets + y.baskets - together) AS similarity
  FROM pairs JOIN sold x ON x.asin = a JOIN sold y ON y.asin = b)
SELECT asin,
  row_number() OVER (PARTITION BY asin ORDER BY similarity DESC, together DESC, rec_asin)::INTEGER
    AS rank,
  rec_asin, together, similarity
FROM partners QUALIFY rank <= 10
"""


def basket_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules with one or two antecedent products and one consequent."""
    return baskets.association_rules(
        baskets.basket_lines(read_table(spark, data_dir, "purchases"))
    )


BASKET_RULES_SQL = f"""
WITH {BASKET_CTES},
rules AS (
  SELECT a AS antecedent_1, NULL AS antecedent_2, b AS consequent, together AS support,
    together / baskets AS confidence
  FROM pairs JOIN sold ON asin = a
  UNION ALL
  SELECT a, b, z.asin, count(*), count(*) / max(together)
  FROM members x JOIN members y USING (order_id)
  JOIN pairs ON a = x.asin AND b = y.asin AND a < b AND together >= 5
  JOIN members z ON z.order_id = x.order_id AND z.asin NOT IN (a, b)
  GROUP BY ALL)
SELECT antecedent_1, antecedent_2, consequent, support AS baskets, confidence,
  confidence * (SELECT count(DISTINCT order_id) FROM members) / sold.baskets AS lift
FROM rules JOIN sold ON asin = consequent WHERE support >= 5 AND confidence >= 0.5
"""


def approx_frequent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs with support of at least 1/5,000, pruning infrequent products first."""
    return baskets.frequent_pairs(
        baskets.basket_lines(read_table(spark, data_dir, "purchases"))
    )


FREQUENT_PAIRS_SQL = f"""
WITH {BASKET_CTES}
SELECT a AS asin_a, b AS asin_b, together AS order_count FROM pairs
WHERE a < b AND together * 5000 >= (SELECT count(DISTINCT order_id) FROM members)
"""


def customer_neighbor_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's top ten unpurchased products, ranked by links from their purchases."""
    purchases = read_table(spark, data_dir, "purchases")
    return neighbors.find_customer_neighbors(
        purchases, read_feed_links(spark, data_dir)
    )


CUSTOMER_NEIGHBORS_SQL = f"""
WITH {FEED_CTES},
owned AS (SELECT DISTINCT customer_code, asin FROM purchases WHERE customer_code IS NOT NULL),
voted AS (
  SELECT customer_code, target AS asin, count(*) AS votes
  FROM owned JOIN links ON source = owned.asin GROUP BY customer_code, target)
SELECT customer_code,
  row_number() OVER (PARTITION BY customer_code ORDER BY votes DESC, asin)::INTEGER AS rank,
  asin AS rec_asin, votes
FROM voted ANTI JOIN owned USING (customer_code, asin) QUALIFY rank <= 10
"""


def next_order_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, return the ten most frequent products in its buyers' next orders."""
    return neighbors.find_next_order_neighbors(read_table(spark, data_dir, "purchases"))


NEXT_ORDER_SQL = """
WITH orders_placed AS (
  SELECT customer_code, order_id, min(ordered_at) AS placed_at, list(DISTINCT asin) AS asins
  FROM purchases WHERE COLUMNS(['customer_code', 'order_id', 'asin', 'ordered_at']) IS NOT NULL
  GROUP BY ALL),
steps AS (
  SELECT asins, lead(asins) OVER (PARTITION BY customer_code ORDER BY placed_at, order_id) AS later
  FROM orders_placed QUALIFY later IS NOT NULL),
starts AS (SELECT unnest(asins) AS asin, later FROM steps),
moves AS (
  SELECT asin, rec_asin, count(*) AS transitions
  FROM (SELECT asin, unnest(later) AS rec_asin FROM starts) WHERE asin <> rec_asin GROUP BY ALL)
SELECT asin,
  row_number() OVER (PARTITION BY asin ORDER BY transitions DESC, rec_asin)::INTEGER AS rank,
  rec_asin, transitions, transitions / step_count AS share
FROM moves JOIN (SELECT asin, count(*) AS step_count FROM starts GROUP BY ALL) USING (asin)
QUALIFY rank <= 10
"""


def link_follow_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often a product's orders included each product its page linked to at the time."""
    purchases = read_table(spark, data_dir, "purchases")
    return follow_through.compute_follow_through_rates(
        purchases, read_table(spark, data_dir, "product_records")
    )


FOLLOW_RATES_SQL = f"""
WITH {FEED_CTES},
orders_placed AS (
  SELECT order_id, min(ordered_at) AS placed_at, list(DISTINCT asin) AS asins
  FROM purchases WHERE COLUMNS(['order_id', 'asin', 'ordered_at']) IS NOT NULL GROUP BY ALL),
members AS (SELECT order_id, placed_at, unnest(asins) AS asin FROM orders_placed),
in_force AS (
  SELECT order_id, members.asin AS source_asin, max(record_id) AS record_id
  FROM members JOIN visits ON visits.asin = members.asin AND crawled_at <= placed_at GROUP BY ALL),
offers AS (
  SELECT order_id, source_asin, unnest(list_distinct(similar_asins)) AS target_asin
  FROM in_force JOIN visits USING (record_id))
SELECT source_asin, target_asin, count(*) AS shown, count(asin) AS followed,
  followed / shown AS follow_rate
FROM offers LEFT JOIN members ON members.order_id = offers.order_id AND asin = target_asin
WHERE target_asin NOT IN ('', source_asin) GROUP BY source_asin, target_asin
"""


def approx_product_buyers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write mergeable sketches and estimate distinct buyers per product, by quarter and overall."""
    sketches = audiences.quarterly_sketches(read_table(spark, data_dir, "purchases"))
    sketches = write_table(
        sketches, resolve_output_folder(spark, output_dir), "buyer_sketches"
    )
    overall_buyers = audiences.estimate_distinct_buyers(sketches).withColumn(
        "period", F.lit("all")
    )
    return audiences.estimate_buyers_by_quarter(sketches).unionByName(overall_buyers)


def approx_similar_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs with high buyer overlap, generating candidates from their rarest buyers."""
    return audiences.find_similar_audiences(read_table(spark, data_dir, "purchases"))

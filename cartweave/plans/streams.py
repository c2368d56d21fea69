"""Backfill each streaming job from its stored feed. ``output_dir`` is the job's folder."""

from pyspark.sql import DataFrame, SparkSession

from cartweave.models.factors import FactorModel
from cartweave.operators import exports
from cartweave.plans.inputs import (
    BASKET_CTES,
    DUMP_CTES,
    FEED_CTES,
    SCORED_CTE,
    SERVED_CTES,
    feed_catalog,
    read_served_lists,
)
from cartweave.sources.tables import read_table
from cartweave.streaming.catalog import DumpIngestJob, FeedCatalogJob
from cartweave.streaming.counts import CustomerRatingsJob, PairCountsJob, TrendingJob
from cartweave.streaming.customers import ConversionsJob, FollowUpJob, SessionsJob
from cartweave.streaming.models import DailyErrorJob, ModelRefreshJob
from cartweave.streaming.replay import replay_files, replay_rows
from cartweave.workspace import resolve_output_folder

_PURCHASE_LINES_CTE = (
    "lines AS (SELECT DISTINCT * FROM purchases WHERE asin IS NOT NULL)"
)


def stream_dump_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally ingest dump files into the catalog and link tables."""
    job = DumpIngestJob(spark, resolve_output_folder(spark, output_dir))
    return replay_files(job, read_table(spark, data_dir, "dump_lines"))


INGESTED_CATALOG_SQL = f"""
WITH {DUMP_CTES}
SELECT asin, title, product_group, file_name, record_count, link_count
FROM dump_catalog JOIN (
  SELECT asin, max(file_name) AS file_name, sum(len(similar_asins))::BIGINT AS link_count
  FROM records GROUP BY asin) USING (asin)
"""


def stream_catalog_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each product's latest crawled page, handling late and duplicate records."""
    job = FeedCatalogJob(spark, resolve_output_folder(spark, output_dir))
    return replay_rows(job, read_table(spark, data_dir, "product_records"))


CURRENT_PAGES_SQL = f"""
WITH {FEED_CTES}
SELECT asin, record_id, crawled_at, c.title, c.product_group,
  coalesce(list_filter(similar_asins, lambda entry: entry <> ''), []) AS similar_asins
FROM feed_catalog c JOIN visits USING (asin)
QUALIFY record_id = max(record_id) OVER (PARTITION BY asin)
"""


def stream_copurchase_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain co-purchase counts for each product pair."""
    job = PairCountsJob(spark, resolve_output_folder(spark, output_dir))
    return replay_rows(job, read_table(spark, data_dir, "purchases"))


PAIR_COUNTS_SQL = f"""
WITH {BASKET_CTES}
SELECT a AS asin_a, b AS asin_b, together AS order_count FROM pairs WHERE a < b
"""


def stream_customer_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the customer-product rating matrix from deduplicated purchase lines."""
    job = CustomerRatingsJob(spark, resolve_output_folder(spark, output_dir))
    return replay_rows(job, read_table(spark, data_dir, "purchases"))


CUSTOMER_RATINGS_SQL = f"""
WITH {_PURCHASE_LINES_CTE}
SELECT customer_code, asin, count(*)::DOUBLE AS rating, sum(coalesce(quantity, 0))::BIGINT AS units,
  max(ordered_at) AS last_ordered_at
FROM lines WHERE customer_code IS NOT NULL GROUP BY ALL
"""


def stream_trending_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the top ten products per seven-day sliding window, as a cold-start fallback."""
    job = TrendingJob(spark, resolve_output_folder(spark, output_dir))
    return replay_rows(job, read_table(spark, data_dir, "purchases"))


TRENDING_SQL = f"""
WITH {_PURCHASE_LINES_CTE},
counted AS (
  SELECT make_timestamp(epoch_us(ordered_at))::DATE - back::INTEGER AS window_start, asin,
    count(*) AS purchase_lines
  FROM lines, range(7) days(back) WHERE ordered_at IS NOT NULL GROUP BY ALL)
SELECT window_start,
  row_number() OVER (PARTITION BY window_start ORDER BY purchase_lines DESC, asin)::INT AS rank,
  asin, purchase_lines
FROM counted QUALIFY rank <= 10
"""


def stream_purchase_recs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit three follow-up recommendations, with product titles, for each purchase."""
    follow_ups = exports.follow_ups(
        read_served_lists(spark, data_dir), feed_catalog(spark, data_dir)
    )
    job = FollowUpJob(spark, resolve_output_folder(spark, output_dir), follow_ups)
    return replay_rows(job, read_table(spark, data_dir, "purchases"))


FOLLOW_UPS_SQL = f"""
WITH {_PURCHASE_LINES_CTE}, {SERVED_CTES}, {FEED_CTES}
SELECT purchase_id, row_number() OVER (PARTITION BY purchase_id ORDER BY position)::INT AS rank,
  rec_asin, coalesce(title, 'N/A') AS title
FROM lines JOIN served USING (asin) LEFT JOIN feed_catalog c ON c.asin = rec_asin
QUALIFY rank <= 3
"""


def stream_session_baskets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each customer's orders using a 30-minute inactivity gap."""
    job = SessionsJob(spark, resolve_output_folder(spark, output_dir))
    return replay_rows(job, read_table(spark, data_dir, "purchases"))


SESSIONS_SQL = f"""
WITH {_PURCHASE_LINES_CTE},
gaps AS (
  SELECT *,
    ordered_at > lag(ordered_at) OVER (PARTITION BY customer_code ORDER BY ordered_at)
      + INTERVAL 30 MINUTES AS opens
  FROM lines WHERE customer_code IS NOT NULL AND ordered_at IS NOT NULL),
numbered AS (
  SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_code ORDER BY ordered_at) AS number
  FROM gaps)
SELECT customer_code, min(ordered_at) AS session_start, max(ordered_at) AS session_end,
  count(*) AS purchase_lines, list(DISTINCT asin ORDER BY asin) AS asins
FROM numbered GROUP BY customer_code, number
"""


def stream_rec_conversions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Attribute purchases to recommendations for products the customer bought in the prior week."""
    job = ConversionsJob(
        spark,
        resolve_output_folder(spark, output_dir),
        read_served_lists(spark, data_dir),
    )
    return replay_rows(job, read_table(spark, data_dir, "purchases"))


CONVERSIONS_SQL = f"""
WITH {_PURCHASE_LINES_CTE}, {SERVED_CTES}
SELECT later.purchase_id, earlier.purchase_id AS trigger_id, position AS rank
FROM lines earlier JOIN served USING (asin)
JOIN lines later ON later.customer_code = earlier.customer_code AND later.asin = rec_asin
WHERE earlier.ordered_at < later.ordered_at
  AND later.ordered_at <= earlier.ordered_at + INTERVAL 168 HOURS
QUALIFY row_number() OVER (
  PARTITION BY later.purchase_id ORDER BY earlier.ordered_at DESC, earlier.purchase_id DESC) = 1
"""


def stream_daily_rmse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor the saved model's daily RMSE and the share of ratings it cannot score."""
    job = DailyErrorJob(
        spark,
        resolve_output_folder(spark, output_dir),
        FactorModel.load(spark, data_dir),
    )
    return replay_rows(job, read_table(spark, data_dir, "ratings"))


DAILY_ERROR_SQL = f"""
WITH {SCORED_CTE}
SELECT make_timestamp(epoch_us(rated_at))::DATE AS rating_day, count(*) AS rated_rows,
  count(prediction) AS scored_rows, (rated_rows - scored_rows) / rated_rows AS cold_share,
  sqrt(avg((rating - prediction) ^ 2)) AS rmse
FROM scored WHERE isfinite(rating) AND rated_at IS NOT NULL GROUP BY rating_day
"""


def stream_model_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a new model version for each micro-batch of ratings and return the latest."""
    job = ModelRefreshJob(spark, resolve_output_folder(spark, output_dir))
    return replay_rows(job, read_table(spark, data_dir, "ratings"))

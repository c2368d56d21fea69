"""Queries that evaluate the saved model and the served recommendation lists."""

from pyspark.sql import DataFrame, SparkSession

from cartweave.functions.numbers import finite_or_null
from cartweave.models import evaluation
from cartweave.models.factors import FactorModel
from cartweave.operators import holdout, list_quality
from cartweave.plans.inputs import (
    FEED_CTES,
    SCORED_CTE,
    SERVED_CTES,
    feed_catalog,
    read_valid_ratings,
)
from cartweave.sources.tables import read_table


def score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each rating row with the saved model, dropping cold-start users and items."""
    rating = finite_or_null("rating").alias("rating")
    pairs = read_table(spark, data_dir, "ratings").select("user_id", "item_id", rating)
    return FactorModel.load(spark, data_dir).predict(pairs)


PAIR_SCORES_SQL = f"""
WITH {SCORED_CTE}
SELECT user_id, item_id, if(isfinite(rating), rating, NULL) AS rating, prediction
FROM scored WHERE prediction IS NOT NULL
"""


def model_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's RMSE, a constant baseline's RMSE and cold-start row counts."""
    scored = FactorModel.load(spark, data_dir).score(
        read_valid_ratings(spark, data_dir)
    )
    return evaluation.error_summary(scored)


MODEL_ERROR_SQL = f"""
WITH {SCORED_CTE}
SELECT count(*) AS rated_rows, count(*) FILTER (cold_user) AS cold_user_rows,
  count(*) FILTER (cold_item) AS cold_item_rows, count(prediction) AS scored_rows,
  sqrt(avg((rating - prediction) ^ 2)) AS rmse,
  stddev_pop(rating) FILTER (prediction IS NOT NULL) AS baseline_rmse
FROM scored WHERE isfinite(rating)
"""


def rmse_by_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's RMSE and rated and scored row counts per item popularity band."""
    scored = FactorModel.load(spark, data_dir).score(
        read_valid_ratings(spark, data_dir)
    )
    return evaluation.error_by_popularity(scored)


ERROR_BY_POPULARITY_SQL = f"""
WITH {SCORED_CTE},
banded AS (
  SELECT *, (2 ^ floor(log2(count(*) OVER (PARTITION BY item_id))))::BIGINT AS band
  FROM scored WHERE isfinite(rating))
SELECT band, count(DISTINCT item_id) AS item_count, count(*) AS rated_rows,
  count(prediction) AS scored_rows, avg(rating) FILTER (prediction IS NOT NULL) AS mean_rating,
  avg(prediction) AS mean_prediction, sqrt(avg((rating - prediction) ^ 2)) AS rmse
FROM banded GROUP BY band
"""


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, hit rate, MRR and NDCG of the served lists at k = 1, 5 and 10."""
    rec_lists = read_table(spark, data_dir, "rec_lists")
    return list_quality.compute_ranking_metrics(
        rec_lists, read_table(spark, data_dir, "ratings")
    )


RANKING_METRICS_SQL = f"""
WITH {SERVED_CTES},
cutoffs(k) AS (VALUES (1), (5), (10)),
relevant AS (
  SELECT user_id, rank, row_number() OVER (PARTITION BY user_id) AS ideal_rank
  FROM (SELECT DISTINCT user_id, item_id FROM ratings WHERE isfinite(rating))
  SEMI JOIN rec_lists USING (user_id) LEFT JOIN entries USING (user_id, item_id)),
users AS (
  SELECT k, user_id, count(*) AS relevant, count(*) FILTER (rank <= k) AS hits,
    max(if(rank <= k, 1 / rank, 0)) AS reciprocal_rank,
    sum(if(rank <= k, 1 / log2(rank + 1), 0)) AS gain,
    sum(if(ideal_rank <= k, 1 / log2(ideal_rank + 1), 0)) AS ideal_gain
  FROM cutoffs, relevant GROUP BY ALL)
SELECT k, count(user_id) AS user_count, avg(hits / k) AS "precision",
  avg(hits / relevant) AS recall, avg(sign(hits)) AS hit_rate, avg(reciprocal_rank) AS mrr,
  avg(gain / ideal_gain) AS ndcg
FROM cutoffs LEFT JOIN users USING (k) GROUP BY k
"""


def rec_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute catalog coverage and the Gini coefficient of exposure for each product group."""
    return list_quality.coverage(
        read_table(spark, data_dir, "rec_lists"),
        read_table(spark, data_dir, "product_ids"),
        feed_catalog(spark, data_dir),
    )


COVERAGE_SQL = f"""
WITH {FEED_CTES}, {SERVED_CTES},
exposures AS (
  SELECT asin, product_group, count(item_id) AS exposure
  FROM feed_catalog LEFT JOIN product_ids USING (asin) LEFT JOIN entries ON item_id = product_id
  GROUP BY ALL),
differences AS (
  SELECT product_group, sum(abs(a.exposure - b.exposure)) / 2 AS difference
  FROM exposures a JOIN exposures b USING (product_group) GROUP BY ALL)
SELECT product_group, count(*) AS products, count(*) FILTER (exposure > 0) AS recommended,
  recommended / products AS coverage, sum(exposure)::BIGINT AS slots,
  max(difference) / nullif(products * slots, 0) AS gini
FROM exposures JOIN differences USING (product_group) GROUP BY product_group
"""


def rec_list_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn between each user's served list and previously exported recommendations."""
    rec_lists = read_table(spark, data_dir, "rec_lists")
    return list_quality.compute_churn(
        rec_lists, read_table(spark, data_dir, "rec_rows")
    )


CHURN_SQL = """
WITH exported AS (SELECT user_id, list(DISTINCT item_id) AS items FROM rec_rows GROUP BY ALL),
sets AS (
  SELECT user_id, coalesce(list_transform(recommendations, lambda r: r.item_id), []) AS new_items,
    coalesce(items, []) AS old_items
  FROM rec_lists FULL JOIN exported USING (user_id))
SELECT user_id, len(list_intersect(new_items, old_items)) AS kept, len(new_items) - kept AS added,
  len(old_items) - kept AS dropped, kept / nullif(kept + added + dropped, 0) AS overlap
FROM sets
"""


def copurchase_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest co-purchase lists against a best-seller baseline on the last four weeks' baskets."""
    return holdout.backtest(read_table(spark, data_dir, "purchases"))


BACKTEST_SQL = """
WITH members AS (
  SELECT DISTINCT order_id, asin, min(ordered_at) OVER (PARTITION BY order_id) AS basket_time
  FROM purchases WHERE order_id IS NOT NULL AND asin IS NOT NULL AND ordered_at IS NOT NULL),
history AS (
  FROM members WHERE basket_time < (SELECT max(basket_time) FROM members) - INTERVAL 672 HOURS),
cases AS (
  SELECT order_id, asin FROM members ANTI JOIN history USING (order_id)
  QUALIFY count(*) OVER (PARTITION BY order_id) > 1),
strengths AS (
  SELECT 'copurchase' AS method, a.asin, b.asin AS rec_asin, count(*) AS strength
  FROM history a JOIN history b USING (order_id) GROUP BY ALL
  UNION ALL
  SELECT 'bestseller', *
  FROM (SELECT DISTINCT asin FROM cases), (SELECT asin, count(*) FROM history GROUP BY ALL)),
lists AS (
  FROM strengths WHERE asin <> rec_asin
  QUALIFY row_number() OVER (PARTITION BY method, asin ORDER BY strength DESC, rec_asin) <= 10),
outcomes AS (
  SELECT method, c.order_id, c.asin, count(other.asin) > 0 AS hit
  FROM cases c JOIN lists USING (asin)
  LEFT JOIN cases other ON other.order_id = c.order_id AND other.asin = rec_asin GROUP BY ALL)
SELECT *, hits / nullif(cases, 0) AS hit_rate FROM (
  SELECT method, (SELECT count(*) FROM cases) AS cases, count(hit) AS served,
    count(*) FILTER (hit) AS hits
  FROM (VALUES ('copurchase'), ('bestseller')) methods(method) LEFT JOIN outcomes USING (method)
  GROUP BY method)
"""

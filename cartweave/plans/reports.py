"""Reporting queries for charts and dashboards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartweave.models import geometry
from cartweave.operators import exports, reports
from cartweave.plans.inputs import EXPORT_CTES, read_parsed_exports
from cartweave.sources.tables import read_table, write_table
from cartweave.workspace import resolve_output_folder


def recommendation_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ten most recommended titles in past CSV exports, with groups and chart labels."""
    export_rows = exports.to_dashboard_columns(
        read_parsed_exports(spark, data_dir).rows
    )
    report = reports.top_titles(export_rows, order=F.struct("file_name", "line_no"))
    return write_table(report, resolve_output_folder(spark, output_dir), "top_titles")


EXPORT_TOP_TITLES_SQL = f"""
WITH {EXPORT_CTES},
grouped AS (
  SELECT Title, coalesce("Group", 'N/A') AS product_group, count(*) AS row_count,
    min((file_name, line_no)) AS first_row
  FROM export_rows WHERE Title IS NOT NULL GROUP BY ALL),
titles AS (
  SELECT Title, last(product_group ORDER BY first_row) AS "Group",
    Title || ' (' || "Group" || ')' AS label, sum(row_count)::BIGINT AS recommendations
  FROM grouped GROUP BY Title)
SELECT row_number() OVER (ORDER BY recommendations DESC, Title)::INTEGER AS rank, *
FROM titles QUALIFY rank <= 10
"""


def title_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recommendations per title, with one product group and a chart label for each."""
    rec_rows = read_table(spark, data_dir, "rec_rows")
    counts = reports.count_titles(rec_rows, reports.export_sort_order())
    return counts.join(reports.count_items_per_title(rec_rows), "title").select(
        "title", "recommendations", "item_count", "product_group", "label"
    )


TITLE_COUNTS_SQL = """
WITH titled AS (
  SELECT title, item_id, coalesce(nullif(product_group, ''), 'N/A') AS filled,
    row_number() OVER (ORDER BY user_id,
      if(isfinite(predicted_rating), predicted_rating, NULL) DESC NULLS LAST, item_id DESC, filled)
      AS position
  FROM rec_rows WHERE title NOT IN ('', 'N/A'))
SELECT title, count(*) AS recommendations, count(DISTINCT item_id) AS item_count,
  arg_max(filled, first_row) AS product_group, title || ' (' || product_group || ')' AS label
FROM (SELECT *, min(position) OVER (PARTITION BY title, filled) AS first_row FROM titled)
GROUP BY title
"""


def score_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a zero-filled user-item score grid from 1,000 sampled rows, for a heatmap."""
    return reports.build_score_grid(read_table(spark, data_dir, "rec_rows"))


def user_item_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all exported scores as a sparse matrix with one row per user."""
    return reports.build_score_vectors(read_table(spark, data_dir, "rec_rows"))


SCORE_VECTORS_SQL = """
SELECT user_id, list(item_id ORDER BY item_id) AS item_ids, list(score ORDER BY item_id) AS scores
FROM (
  SELECT user_id, item_id, avg(predicted_rating) AS score
  FROM rec_rows WHERE isfinite(predicted_rating) GROUP BY ALL)
GROUP BY user_id
"""


def dashboard_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the dashboard's counts, reach and mean score by group and title, with subtotals."""
    rollup = reports.build_dashboard_rollup(read_table(spark, data_dir, "rec_rows"))
    return write_table(rollup, resolve_output_folder(spark, output_dir), "dashboard")


DASHBOARD_SQL = """
SELECT ['title', 'group', NULL, 'all'][grouping(product_group, title) + 1] AS level,
  product_group, title, count(*) AS recommendations, count(DISTINCT user_id) AS user_count,
  count(DISTINCT item_id) AS item_count,
  avg(predicted_rating) FILTER (isfinite(predicted_rating)) AS mean_score
FROM (
  SELECT * REPLACE (
    coalesce(nullif(title, ''), 'N/A') AS title,
    coalesce(nullif(product_group, ''), 'N/A') AS product_group)
  FROM rec_rows)
GROUP BY ROLLUP (product_group, title) HAVING count(*) > 0
"""


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate score percentiles per product group, for choosing display thresholds."""
    return reports.compute_score_quantiles(read_table(spark, data_dir, "rec_rows"))


def product_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each item to one of ten clusters and write each cluster's centroid and size."""
    assignments = geometry.assign_clusters(read_table(spark, data_dir, "item_factors"))
    folder = resolve_output_folder(spark, output_dir)
    centroids = write_table(geometry.cluster_means(assignments), folder, "clusters")
    return geometry.distances_to_means(assignments, centroids)


def product_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project item factors onto the first two principal components, for plotting clusters."""
    return geometry.principal_coordinates(read_table(spark, data_dir, "item_factors"))

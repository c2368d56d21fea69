"""Each step of the export and reporting pipeline as a query, for inspecting its output."""

from pyspark.sql import DataFrame, SparkSession

from cartweave.jobs import EXPORT_NAME
from cartweave.operators import exports, reports
from cartweave.plans.exports import SERVED_EXPORT_SQL, export_recs
from cartweave.plans.inputs import (
    EXPORT_CTES,
    SERVED_CTES,
    feed_catalog,
    restore_text_files,
)
from cartweave.plans.reports import TITLE_COUNTS_SQL
from cartweave.sources import export_csv, text_files
from cartweave.sources.tables import read_table
from cartweave.workspace import resolve_output_folder


def flatten_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the served lists into one ranked row per recommendation."""
    return exports.flatten_lists(read_table(spark, data_dir, "rec_lists"))


LIST_ENTRIES_SQL = f"""
WITH {SERVED_CTES} SELECT user_id, rank, item_id, rating::DOUBLE AS score FROM entries
"""


def decode_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each recommended item's ASIN, or ``N/A`` for unknown ids."""
    ids = read_table(spark, data_dir, "product_ids")
    return exports.decode_items(flatten_recs(spark, data_dir), ids)


DECODED_ENTRIES_SQL = f"""
SELECT e.*, coalesce(asin, 'N/A') AS asin
FROM ({LIST_ENTRIES_SQL}) e LEFT JOIN product_ids ON product_id = item_id
"""


def enrich_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the served recommendations with each item's ASIN, title and group."""
    ids = read_table(spark, data_dir, "product_ids")
    return exports.describe_items(
        flatten_recs(spark, data_dir), ids, feed_catalog(spark, data_dir)
    )


DESCRIBED_ENTRIES_SQL = f"""
FROM ({SERVED_EXPORT_SQL}) entries(user_id, rank, item_id, asin, title, product_group, score)
SELECT user_id, rank, item_id, score, asin, title, product_group
"""


def project_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the six export columns for the served lists, without writing them."""
    ids = read_table(spark, data_dir, "product_ids")
    rows = exports.export_rows(
        flatten_recs(spark, data_dir), ids, feed_catalog(spark, data_dir)
    )
    return rows.select(*export_csv.EXPORT_SCHEMA.names)


EXPORT_COLUMNS_SQL = f"SELECT * EXCLUDE (rank) FROM ({SERVED_EXPORT_SQL})"


def write_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the served lists to CSV and read them back. Missing text is read as null."""
    folder = resolve_output_folder(spark, output_dir)
    export_recs(spark, data_dir, folder)
    return export_csv.read_export(spark, f"{folder}/{EXPORT_NAME}")


EXPORT_READ_BACK_SQL = f"""
SELECT userId, itemId, nullif(ASIN, 'N/A') AS ASIN, nullif(Title, 'N/A') AS Title,
  nullif("Group", 'N/A') AS "Group", PredictedRating
FROM ({SERVED_EXPORT_SQL})
"""


def read_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid rows of past CSV exports, with file names and one-based line numbers."""
    folder = restore_text_files(spark, data_dir, "export_lines")
    return export_csv.parse_export_lines(
        text_files.read_numbered_lines(spark, folder)
    ).rows


LOCATED_EXPORT_ROWS_SQL = f"""
WITH {EXPORT_CTES},
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS place FROM export_lines)
SELECT export_rows.* REPLACE (place AS line_no)
FROM export_rows JOIN numbered USING (file_name, line_no)
"""


def distinct_title_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the exported rows for each distinct title and group pair."""
    rows = read_table(spark, data_dir, "rec_rows")
    return reports.count_title_groups(rows, reports.export_sort_order()).drop(
        "first_row"
    )


TITLE_GROUP_PAIRS_SQL = """
SELECT title, if(product_group <> '', product_group, 'N/A') AS product_group,
  count(*) AS recommendations
FROM rec_rows WHERE title NOT IN ('', 'N/A') GROUP BY 1, 2
"""


def title_group_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each title to the single product group used for it in reports."""
    return _load_title_counts(spark, data_dir).select("title", "product_group")


GROUP_OF_TITLE_SQL = f"SELECT title, product_group FROM ({TITLE_COUNTS_SQL})"


def label_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chart label for each title."""
    return _load_title_counts(spark, data_dir).select("title", "label")


TITLE_LABELS_SQL = f"SELECT title, label FROM ({TITLE_COUNTS_SQL})"


def top_titles_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's ten most recommended titles, with their groups and labels."""
    return reports.top_titles(
        read_table(spark, data_dir, "rec_rows"), reports.export_sort_order()
    )


TOP_TITLES_TABLE_SQL = f"""
SELECT row_number() OVER (ORDER BY recommendations DESC, title)::INTEGER AS rank, title AS Title,
  product_group AS "Group", label, recommendations
FROM ({TITLE_COUNTS_SQL}) QUALIFY rank <= 10
"""


def top_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recommended titles and their counts."""
    return top_titles_table(spark, data_dir).select("Title", "recommendations")


TOP_TITLE_COUNTS_SQL = f"SELECT Title, recommendations FROM ({TOP_TITLES_TABLE_SQL})"


def top_title_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the exported rows to the ten most recommended titles."""
    rows = read_table(spark, data_dir, "rec_rows")
    return reports.filter_by_titles(rows, top_titles(spark, data_dir))


TOP_TITLE_ROWS_SQL = (
    f"FROM rec_rows WHERE title IN (SELECT Title FROM ({TOP_TITLES_TABLE_SQL}))"
)


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 1,000 exported scores for the heatmap."""
    return reports.sample_scores(read_table(spark, data_dir, "rec_rows"))


def _load_title_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.count_titles(
        read_table(spark, data_dir, "rec_rows"), reports.export_sort_order()
    )

"""Queries that write and read the CSV export."""

from pyspark.sql import DataFrame, SparkSession

from cartweave.jobs import EXPORT_NAME
from cartweave.operators import exports
from cartweave.plans.inputs import (
    EXPORT_CTES,
    FEED_CTES,
    SERVED_CTES,
    feed_catalog,
    read_parsed_exports,
)
from cartweave.sources import export_csv
from cartweave.sources.tables import read_table, write_table
from cartweave.workspace import materialize, resolve_output_folder


def export_recs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the served lists as a CSV with each item's ASIN, title and group."""
    ranked_recs = exports.flatten_lists(read_table(spark, data_dir, "rec_lists"))
    ids = read_table(spark, data_dir, "product_ids")
    rows = materialize(
        exports.export_rows(ranked_recs, ids, feed_catalog(spark, data_dir))
    )
    export_csv.write_export(
        rows, f"{resolve_output_folder(spark, output_dir)}/{EXPORT_NAME}"
    )
    return rows


SERVED_EXPORT_SQL = f"""
WITH {FEED_CTES}, {SERVED_CTES}
SELECT user_id AS userId, rank, item_id AS itemId, coalesce(asin, 'N/A') AS ASIN,
  coalesce(title, 'N/A') AS Title, coalesce(product_group, 'N/A') AS "Group",
  rating::DOUBLE AS PredictedRating
FROM entries LEFT JOIN product_ids ON product_id = item_id LEFT JOIN feed_catalog USING (asin)
"""


def read_export_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load past CSV exports as typed rows and quarantine invalid lines."""
    parsed = read_parsed_exports(spark, data_dir)
    write_table(
        parsed.rejected.drop("line_no"),
        resolve_output_folder(spark, output_dir),
        "rejected_rows",
    )
    return parsed.rows.drop("line_no")


PARSED_EXPORTS_SQL = f"WITH {EXPORT_CTES} SELECT * EXCLUDE (line_no) FROM export_rows"

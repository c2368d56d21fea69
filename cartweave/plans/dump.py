"""Queries that parse, validate and explore the product dump."""

from pyspark.sql import DataFrame, SparkSession

from cartweave.operators import categories, dump, dump_quality, reviews
from cartweave.plans.inputs import DUMP_CTES, SPACES_SQL, read_dump_records
from cartweave.sources.tables import read_table, write_table
from cartweave.workspace import materialize, resolve_output_folder


def parse_product_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each block of the dump into its ASIN, title, group and similar products."""
    lines = dump.blank_unmatched_lines(
        read_table(spark, data_dir, "dump_lines"), dump.FIELD_LABELS
    )
    return dump.assemble_blocks(dump.assign_blocks(lines)).drop("block")


PRODUCT_BLOCKS_SQL = f"WITH {DUMP_CTES} SELECT * FROM blocks"


def build_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the dump's catalog, using the title and group from the last record for each ASIN."""
    catalog = dump.catalog(read_dump_records(spark, data_dir))
    return write_table(catalog, resolve_output_folder(spark, output_dir), "catalog")


DUMP_CATALOG_SQL = f"WITH {DUMP_CTES} SELECT * FROM dump_catalog"


def extract_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the dump's valid customer reviews and quarantine invalid review lines."""
    folder = resolve_output_folder(spark, output_dir)
    parsed = materialize(
        reviews.parse_review_lines(read_table(spark, data_dir, "dump_lines"))
    )
    write_table(reviews.rejected_reviews(parsed), folder, "rejected_reviews")
    return write_table(reviews.filter_valid_reviews(parsed), folder, "reviews")


REVIEWS_SQL = f"""
WITH {DUMP_CTES},
tokenized AS (
  SELECT file_name, line_no, asin, regexp_extract_all(text, '[^{SPACES_SQL}]+') AS t
  FROM placed JOIN records USING (file_name, first_line))
SELECT file_name, line_no, asin, try_cast(t[1] AS DATE) AS review_date, t[3] AS customer_code,
  t[5]::INTEGER AS stars, t[7]::INTEGER AS votes, t[9]::INTEGER AS helpful
FROM tokenized
WHERE len(t) = 9 AND [t[2], t[4], t[6], t[8]] = ['customer:', 'rating:', 'votes:', 'helpful:']
  AND t[1] SIMILAR TO '[0-9]{{4}}(-[0-9]{{1,2}}){{2}}' AND year(review_date) >= 1900
  AND t[5] SIMILAR TO '[1-5]' AND t[7] SIMILAR TO '[0-9]{{1,9}}' AND t[9] SIMILAR TO '[0-9]{{1,9}}'
"""


def validate_dump(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write data quality issues for blocks that ingestion would drop, overwrite or misparse."""
    issues = dump_quality.find_block_issues(read_table(spark, data_dir, "dump_lines"))
    return write_table(issues, resolve_output_folder(spark, output_dir), "issues")


DUMP_ISSUES_SQL = f"""
WITH {DUMP_CTES},
facts AS (
  SELECT file_name, first_line, bool_or(text LIKE 'Id:%') AS has_id,
    count_if(text LIKE 'ASIN:_%') AS key_lines,
    bool_or(text LIKE 'similar:%' AND t[1] IS DISTINCT FROM (len(t) - 1)::VARCHAR) AS miscounted
  FROM (SELECT *, regexp_extract_all(text[9:], '[^{SPACES_SQL}]+') AS t FROM placed) GROUP BY ALL),
checks AS (
  SELECT file_name, first_line, unnest([
      if(key_lines > 1, 'several_keys', NULL),
      if(NOT is_last, 'superseded', NULL),
      if(coalesce(title, '') = '', 'no_title', NULL),
      if(coalesce(product_group, '') = '', 'no_group', NULL),
      if(miscounted, 'bad_count', NULL),
      if(list_contains(similar_asins, asin), 'self_link', NULL),
      if(list_unique(similar_asins) < len(similar_asins), 'repeated_link', NULL)]) AS issue,
    asin
  FROM records JOIN facts USING (file_name, first_line))
SELECT * FROM checks WHERE issue IS NOT NULL
UNION ALL
SELECT file_name, first_line, 'no_key', asin
FROM blocks JOIN facts USING (file_name, first_line) WHERE has_id AND asin IS NULL
"""


def category_product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products under each category, and those with outgoing links."""
    lines = read_table(spark, data_dir, "dump_lines")
    return categories.category_counts(categories.product_categories(lines))


CATEGORY_COUNTS_SQL = f"""
WITH {DUMP_CTES},
paths AS (
  SELECT asin, len(similar_asins) > 0 AS has_links, regexp_extract_all(text, '[^|]+') AS segments
  FROM placed JOIN records USING (file_name, first_line) WHERE is_last AND text LIKE '|%')
SELECT array_to_string(segments[1:depth], '|') AS category_path, depth::INTEGER AS depth,
  count(DISTINCT asin) AS products, count(DISTINCT asin) FILTER (has_links) AS linking_products
FROM (SELECT *, generate_subscripts(segments, 1) AS depth FROM paths) GROUP BY ALL
"""

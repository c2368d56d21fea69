"""Shared query inputs and their equivalent SQL CTEs."""

from pyspark.sql import DataFrame, SparkSession

from cartweave.operators import dump, exports, feed, ratings
from cartweave.sources import export_csv, text_files
from cartweave.sources.tables import read_table
from cartweave.workspace import new_scratch_path

SPACES_SQL = r"\t-\r\x1c- \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"


def restore_text_files(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Write a table of lines back to text files in a scratch directory and return its path."""
    folder = new_scratch_path(spark)
    text_files.write_lines(read_table(spark, data_dir, table_name), folder)
    return folder


def read_dump_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the product dump records that have an ASIN."""
    return dump.parse_records(read_table(spark, data_dir, "dump_lines"))


DUMP_CTES = f"""
stripped AS (
  SELECT file_name, line_no,
    regexp_replace(line_text, '^[{SPACES_SQL}]+|[{SPACES_SQL}]+$', '', 'g') AS text
  FROM dump_lines),
placed AS (
  SELECT *, coalesce(
    max(line_no) FILTER (text LIKE 'Id:%') OVER so_far, min(line_no) OVER so_far) AS first_line
  FROM stripped WINDOW so_far AS (PARTITION BY file_name ORDER BY line_no)),
blocks AS (
  SELECT file_name, first_line, count(*) AS line_count,
    arg_max(nullif(regexp_extract(text, '^ASIN:[{SPACES_SQL}]*([^{SPACES_SQL}]+)', 1), ''), line_no)
      AS asin,
    arg_max(regexp_replace(text, '^title:[{SPACES_SQL}]*', ''), line_no)
      FILTER (text LIKE 'title:%') AS title,
    arg_max(regexp_replace(text, '^group:[{SPACES_SQL}]*', ''), line_no)
      FILTER (text LIKE 'group:%') AS product_group,
    coalesce(
      arg_max(regexp_extract_all(text[9:], '[^{SPACES_SQL}]+')[2:], line_no)
        FILTER (regexp_matches(text, '^similar:[{SPACES_SQL}]*[0-9]+[{SPACES_SQL}]')),
      []) AS similar_asins
  FROM placed GROUP BY ALL),
records AS (
  SELECT *,
    row_number() OVER (PARTITION BY asin ORDER BY file_name DESC, first_line DESC) = 1 AS is_last,
    count(*) OVER (PARTITION BY asin) AS record_count
  FROM blocks WHERE asin IS NOT NULL),
dump_catalog AS (
  SELECT asin, coalesce(nullif(title, ''), 'N/A') AS title,
    coalesce(nullif(product_group, ''), 'N/A') AS product_group, record_count
  FROM records WHERE is_last),
dump_links AS (SELECT asin AS source_asin, unnest(similar_asins) AS target_asin FROM records),
dump_ids AS (
  SELECT asin, row_number() OVER (ORDER BY asin) - 1 AS product_id
  FROM (SELECT source_asin AS asin FROM dump_links UNION SELECT target_asin FROM dump_links))"""


def feed_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product catalog from the crawl feed."""
    return feed.catalog(read_table(spark, data_dir, "product_records"))


def read_feed_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the distinct links from the crawl feed."""
    return feed.links(read_table(spark, data_dir, "product_records"))


FEED_CTES = """
visits AS (SELECT DISTINCT * FROM product_records WHERE asin <> ''),
feed_catalog AS (
  SELECT asin, coalesce(nullif(title, ''), 'N/A') AS title,
    coalesce(nullif(product_group, ''), 'N/A') AS product_group
  FROM visits QUALIFY record_id = max(record_id) OVER (PARTITION BY asin)),
links AS (
  SELECT DISTINCT asin AS source, target
  FROM (SELECT asin, unnest(similar_asins) AS target FROM visits) WHERE target <> '')"""


def read_valid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rating feed, keeping only rows with a finite rating."""
    return ratings.filter_valid_ratings(read_table(spark, data_dir, "ratings"))


def read_served_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the currently served recommendation lists, with ids decoded to ASINs."""
    rec_lists = read_table(spark, data_dir, "rec_lists")
    return exports.decode_recommendation_lists(
        rec_lists, read_table(spark, data_dir, "product_ids")
    )


SERVED_CTES = """
entries AS (
  SELECT user_id, generate_subscripts(recommendations, 1)::INTEGER AS rank,
    unnest(recommendations, recursive := true)
  FROM rec_lists),
served AS (
  SELECT u.asin, rank AS position, i.asin AS rec_asin
  FROM entries
  JOIN product_ids u ON u.product_id = user_id JOIN product_ids i ON i.product_id = item_id
  WHERE user_id <> item_id)"""

BASKET_CTES = """
members AS (
  SELECT DISTINCT order_id, asin FROM purchases WHERE order_id IS NOT NULL AND asin IS NOT NULL),
sold AS (SELECT asin, count(*) AS baskets FROM members GROUP BY ALL),
pairs AS (
  SELECT a.asin AS a, b.asin AS b, count(*) AS together
  FROM members a JOIN members b ON a.order_id = b.order_id AND a.asin <> b.asin GROUP BY ALL)"""

SCORED_CTE = """
scored AS (
  SELECT ratings.*, u.user_id IS NULL AS cold_user, i.item_id IS NULL AS cold_item,
    list_dot_product(u.features::DOUBLE[], i.features::DOUBLE[]) AS prediction
  FROM ratings
  LEFT JOIN user_factors u ON u.user_id = ratings.user_id
  LEFT JOIN item_factors i ON i.item_id = ratings.item_id)"""


def read_parsed_exports(spark: SparkSession, data_dir: str) -> export_csv.ParsedExport:
    """Parse past CSV exports into valid and rejected rows."""
    folder = restore_text_files(spark, data_dir, "export_lines")
    return export_csv.parse_export_lines(text_files.read_lines(spark, folder))


EXPORT_CTES = """
export_fields AS (
  SELECT file_name, line_no, list_transform(
    regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
    lambda f: nullif(nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), ''), 'N/A')) AS f
  FROM export_lines WHERE regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"]*),){6}')),
export_rows AS (
  SELECT file_name, line_no, try_cast(f[1] AS BIGINT) AS userId, try_cast(f[2] AS BIGINT) AS itemId,
    f[3] AS ASIN, f[4] AS Title, f[5] AS "Group", try_cast(f[6] AS DOUBLE) AS PredictedRating
  FROM export_fields
  WHERE regexp_full_match(f[1], '-?[0-9]+') AND userId IS NOT NULL
    AND regexp_full_match(f[2], '-?[0-9]+') AND itemId IS NOT NULL
    AND (f[6] IS NULL OR isfinite(PredictedRating)
      AND regexp_full_match(f[6], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')))"""

"""Each step of the ingestion and training pipeline as a query, for inspecting its output."""

from pyspark.sql import DataFrame, SparkSession

from cartweave.models import als, evaluation
from cartweave.models.factors import FactorModel
from cartweave.operators import dictionary, dump, ratings
from cartweave.plans.dump import parse_product_records
from cartweave.plans.inputs import DUMP_CTES, read_dump_records, restore_text_files
from cartweave.sources import text_files
from cartweave.sources.tables import read_table
from cartweave.workspace import materialize

_BLOCK_KEYS = ("file_name", "first_line")


def scan_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dump's text files, numbering the lines from 1 in each file."""
    return text_files.read_numbered_lines(
        spark, restore_text_files(spark, data_dir, "dump_lines")
    )


NUMBERED_LINES_SQL = """
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS line_no, line_text
FROM dump_lines
"""


def strip_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip leading and trailing whitespace from the dump's lines."""
    return dump.strip_lines(read_table(spark, data_dir, "dump_lines"))


STRIPPED_LINES_SQL = f"WITH {DUMP_CTES} SELECT * FROM stripped"


def assemble_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file name, first line and line count of each block in the dump."""
    return parse_product_records(spark, data_dir).select(*_BLOCK_KEYS, "line_count")


BLOCK_EXTENTS_SQL = (
    f"WITH {DUMP_CTES} SELECT file_name, first_line, line_count FROM blocks"
)


def extract_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each block's ASIN, which may be null."""
    return parse_product_records(spark, data_dir).select(*_BLOCK_KEYS, "asin")


BLOCK_KEYS_SQL = f"WITH {DUMP_CTES} SELECT file_name, first_line, asin FROM blocks"


def extract_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each block's title, which may be empty or null."""
    return parse_product_records(spark, data_dir).select(*_BLOCK_KEYS, "title")


BLOCK_TITLES_SQL = f"WITH {DUMP_CTES} SELECT file_name, first_line, title FROM blocks"


def extract_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each block's product group, which may be empty or null."""
    return parse_product_records(spark, data_dir).select(*_BLOCK_KEYS, "product_group")


BLOCK_GROUPS_SQL = (
    f"WITH {DUMP_CTES} SELECT file_name, first_line, product_group FROM blocks"
)


def extract_similar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each block's list of similar products."""
    return parse_product_records(spark, data_dir).select(*_BLOCK_KEYS, "similar_asins")


BLOCK_LISTS_SQL = (
    f"WITH {DUMP_CTES} SELECT file_name, first_line, similar_asins FROM blocks"
)


def filter_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed fields of the blocks that have an ASIN."""
    return read_dump_records(spark, data_dir).drop("block")


KEYED_RECORDS_SQL = f"""
WITH {DUMP_CTES} SELECT file_name, asin, title, product_group, similar_asins FROM records
"""


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's title and group, filling null or empty values with ``N/A``."""
    records = dump.fill_missing_text(read_dump_records(spark, data_dir))
    return records.select("asin", "title", "product_group")


FILLED_RECORDS_SQL = f"""
WITH {DUMP_CTES}
SELECT asin, if(title <> '', title, 'N/A') AS title,
  if(product_group <> '', product_group, 'N/A') AS product_group
FROM records
"""


def explode_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dump's links, including duplicates, self-links and unknown targets."""
    return dump.links(read_dump_records(spark, data_dir))


DUMP_LINKS_SQL = f"WITH {DUMP_CTES} SELECT * FROM dump_links"


def vertex_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct source and target ASINs of the dump's links."""
    return dictionary.linked_keys(explode_edges(spark, data_dir)).select("asin")


LINKED_KEYS_SQL = f"WITH {DUMP_CTES} SELECT asin FROM dump_ids"


def dense_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign dense, zero-based ids to the dump's linked products, in ASIN order."""
    return dictionary.assign_dense_ids(vertex_union(spark, data_dir))


DUMP_IDS_SQL = f"WITH {DUMP_CTES} SELECT * FROM dump_ids"


def encode_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the dump's links as ``(user_id, item_id)`` pairs."""
    links = materialize(explode_edges(spark, data_dir))
    ids = dictionary.assign_dense_ids(dictionary.linked_keys(links))
    return dictionary.encode_links(links, ids).select(*ratings.USER_ITEM_KEYS)


ENCODED_LINKS_SQL = f"""
WITH {DUMP_CTES}
SELECT u.product_id AS user_id, i.product_id AS item_id
FROM dump_links JOIN dump_ids u ON u.asin = source_asin JOIN dump_ids i ON i.asin = target_asin
"""


def unit_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main job's training matrix, with a rating of 1.0 for every link."""
    return ratings.build_unit_ratings(encode_edges(spark, data_dir))


UNIT_RATINGS_SQL = f"SELECT *, 1::DOUBLE AS rating FROM ({ENCODED_LINKS_SQL})"


def als_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train ALS on all of the dump's links and return the user and item factors."""
    return als.fit(materialize(unit_ratings(spark, data_dir))).vectors()


def als_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train ALS on 80% of the dump's links and return predictions for the held-out 20%."""
    model, test_ratings = _fit_with_holdout(spark, data_dir)
    return model.predict(test_ratings)


def rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the holdout RMSE and count the held-out links that could not be scored."""
    model, test_ratings = _fit_with_holdout(spark, data_dir)
    return evaluation.error_summary(model.score(test_ratings))


def _fit_with_holdout(
    spark: SparkSession, data_dir: str
) -> tuple[FactorModel, DataFrame]:
    rows = materialize(ratings.with_split(unit_ratings(spark, data_dir)))
    return als.fit(ratings.filter_split(rows, ratings.TRAIN)), ratings.filter_split(
        rows, ratings.TEST
    )

"""Schemas and I/O for the shop's Parquet tables, stored at ``<folder>/<name>.parquet``."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_LINES_SCHEMA = "file_name string, line_no bigint, line_text string"

SCHEMAS = {
    "dump_lines": _LINES_SCHEMA,
    "export_lines": _LINES_SCHEMA,
    "product_records": (
        "record_id bigint, asin string, title string, product_group string, "
        "similar_asins array<string>, crawled_at timestamp"
    ),
    "purchases": (
        "purchase_id bigint, order_id bigint, customer_code string, asin string, "
        "quantity int, ordered_at timestamp"
    ),
    "ratings": "user_id bigint, item_id bigint, rating double, rated_at timestamp",
    "product_ids": "product_id bigint, asin string",
    "user_factors": "user_id bigint, features array<float>",
    "item_factors": "item_id bigint, features array<float>",
    "rec_lists": "user_id bigint, recommendations array<struct<item_id: bigint, rating: float>>",
    "rec_rows": (
        "user_id bigint, item_id bigint, asin string, title string, product_group string, "
        "predicted_rating double"
    ),
    "orders": "o_orderkey bigint, o_custkey bigint",
    "lineitem": "l_orderkey bigint, l_partkey bigint",
}


def table_path(folder: str, name: str) -> str:
    """Return the path of table ``name`` in ``folder``."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_saved_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table written by an earlier job, inferring the schema from its files."""
    return spark.read.parquet(table_path(folder, name))


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so reading it needs no Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` in overwrite mode and return a DataFrame backed by the written files."""
    path = table_path(folder, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

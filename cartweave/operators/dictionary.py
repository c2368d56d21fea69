"""The id dictionary ``(asin, product_id)``: one integer id space shared by users and items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartweave.operators.joins import join_lookup
from cartweave.operators.ordering import add_row_numbers


def linked_keys(links: DataFrame) -> DataFrame:
    """Return the distinct ASINs in ``links``, flagged ``is_user`` (source) and ``is_item`` (target)."""
    endpoints = links.select(
        F.posexplode(F.array("source_asin", "target_asin")).alias("end", "asin")
    )
    return endpoints.groupBy("asin").agg(
        F.bool_or(F.col("end") == 0).alias("is_user"),
        F.bool_or(F.col("end") == 1).alias("is_item"),
    )


def assign_dense_ids(keys: DataFrame, start: int = 0) -> DataFrame:
    """Add a sequential ``product_id`` to distinct keys, in key order and beginning at ``start``."""
    return add_row_numbers(keys, "asin", "product_id", start)


def assign_new_ids(
    dictionary: DataFrame, keys: DataFrame, reserved_ids: DataFrame | None = None
) -> DataFrame:
    """Assign ids to distinct keys missing from the dictionary, starting after its maximum id.

    ``reserved_ids`` is a single-column DataFrame of additional ids that the new ids must exceed.
    """
    used_ids = dictionary.select("product_id")
    max_id = (
        (used_ids if reserved_ids is None else used_ids.union(reserved_ids))
        .agg(F.max("product_id"))
        .first()[0]
    )
    new_keys = keys.select("asin").join(dictionary, "asin", "left_anti")
    return assign_dense_ids(new_keys, start=0 if max_id is None else max_id + 1)


def with_id(
    df: DataFrame,
    dictionary: DataFrame,
    key_column: str,
    output_column: str,
    how: str = "inner",
) -> DataFrame:
    """Add the id for ``key_column`` as ``output_column``. An inner join drops unknown keys."""
    return join_lookup(
        df,
        dictionary.select("asin", "product_id").toDF(key_column, output_column),
        key_column,
        how,
    )


def with_key(
    df: DataFrame,
    dictionary: DataFrame,
    id_column: str,
    output_column: str,
    how: str = "inner",
) -> DataFrame:
    """Add the key for ``id_column`` as ``output_column``. An inner join drops unknown ids."""
    lookup = dictionary.select("product_id", "asin").toDF(id_column, output_column)
    return join_lookup(df, lookup, id_column, how)


def encode_links(links: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add the id of each link's source as ``user_id`` and of its target as ``item_id``."""
    with_user_id = with_id(links, dictionary, "source_asin", "user_id")
    return with_id(with_user_id, dictionary, "target_asin", "item_id")

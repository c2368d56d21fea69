"""Parse the category hierarchy from the dump's ``|a|b|c`` lines."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartweave.operators import dump
from cartweave.operators.joins import join_lookup

SEPARATOR = "|"


def product_categories(lines: DataFrame) -> DataFrame:
    """Return one ``(asin, has_links, category_path, depth)`` row per product and category.

    Ancestor categories are included. As in the catalog, only each ASIN's latest record is used.
    """
    prefixes = [dump.KEY_LABEL, dump.SIMILAR_LABEL, re.escape(SEPARATOR)]
    block_lines = dump.assign_blocks(dump.filter_lines_by_prefix(lines, prefixes))
    is_category = F.col("text").startswith(SEPARATOR)
    records = dump.filter_keyed_records(
        dump.assemble_blocks(block_lines.filter(~is_category))
    )
    latest_records = dump.get_latest_records(
        records.withColumn("has_links", F.size("similar_asins") > 0),
        [*dump.BLOCK_KEY, "has_links"],
    )

    segments = F.array_remove(F.split("text", re.escape(SEPARATOR)), "")
    depth = F.col("index") + 1
    return (
        join_lookup(block_lines.filter(is_category), latest_records, dump.BLOCK_KEY)
        .select("asin", "has_links", segments.alias("segments"))
        .select("*", F.posexplode("segments").alias("index", "segment"))
        .select(
            "asin",
            "has_links",
            F.array_join(F.slice("segments", 1, depth), SEPARATOR).alias(
                "category_path"
            ),
            depth.alias("depth"),
        )
        .distinct()
    )


def category_counts(memberships: DataFrame) -> DataFrame:
    """Count the products in each category, and how many of them have links."""
    return memberships.groupBy("category_path", "depth").agg(
        F.count("*").alias("products"),
        F.count_if("has_links").alias("linking_products"),
    )

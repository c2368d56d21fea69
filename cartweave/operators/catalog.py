"""Upsert and profile catalogs: ``(asin, title, product_group)`` tables with one row per ASIN."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartweave.functions.numbers import total
from cartweave.functions.text import MISSING, missing_to_null
from cartweave.operators.joins import join_lookup


def upsert_catalog(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``existing`` and add each key's ``status``.

    The status is ``inserted``, ``updated``, ``unchanged``, or ``kept`` if only ``existing`` has it.
    """
    fields = F.struct("title", "product_group")
    old, new = F.col("old"), F.col("new")
    status = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    return (
        existing.select("asin", fields.alias("old"))
        .join(updates.select("asin", fields.alias("new")), "asin", "full")
        .select("asin", F.coalesce(new, old).alias("merged"), status.alias("status"))
        .select("asin", "merged.*", "status")
    )


def group_profile(catalog: DataFrame, links: DataFrame) -> DataFrame:
    """Profile each product group's size, missing titles and coverage by distinct ``links``."""
    catalog_keys = catalog.select(
        F.col("asin").alias("target_asin"), F.lit(True).alias("known")
    )
    outgoing = (
        join_lookup(links, catalog_keys, "target_asin", "left")
        .groupBy(F.col("source_asin").alias("asin"))
        .agg(
            F.count("*").alias("outgoing"),
            F.count_if(F.isnull("known")).alias("dangling"),
        )
    )
    incoming = links.groupBy(F.col("target_asin").alias("asin")).agg(
        F.count("*").alias("incoming")
    )
    return (
        catalog.join(outgoing, "asin", "left")
        .join(incoming, "asin", "left")
        .groupBy("product_group")
        .agg(
            F.count("*").alias("products"),
            F.count_if(F.col("title") == MISSING).alias("untitled"),
            F.count_distinct(missing_to_null("title")).alias("distinct_titles"),
            F.count_if(F.isnull("outgoing")).alias("never_source"),
            F.count_if(F.isnull("incoming")).alias("never_target"),
            total("outgoing").alias("links"),
            total("dangling").alias("dangling_links"),
        )
    )


def dangling_targets(
    catalog: DataFrame, links: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Return targets of distinct ``links`` not in the catalog, with source and purchase counts."""
    dangling = (
        links.groupBy(F.col("target_asin").alias("asin"))
        .agg(F.count("*").alias("sources"), F.min("source_asin").alias("first_source"))
        .join(catalog.select("asin"), "asin", "left_anti")
    )
    return dangling.join(count_purchase_lines(purchases), "asin", "left").fillna(
        0, ["purchase_lines"]
    )


def count_purchase_lines(purchases: DataFrame) -> DataFrame:
    """Count each product's ``purchase_lines``, deduplicated by ``purchase_id``."""
    return purchases.groupBy("asin").agg(
        F.count_distinct("purchase_id").alias("purchase_lines")
    )

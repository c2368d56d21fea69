"""Queries that maintain and profile the catalog and the id dictionary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartweave.operators import catalog, dictionary, dump, feed
from cartweave.plans.inputs import (
    DUMP_CTES,
    FEED_CTES,
    read_dump_records,
    feed_catalog,
    read_feed_links,
)
from cartweave.sources.tables import SCHEMAS, read_table, write_table
from cartweave.sources.versioned_table import VersionedTable, upsert_by
from cartweave.workspace import materialize, resolve_output_folder


def dense_product_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a dictionary of dense, zero-based ids for the feed's linked products, in ASIN order."""
    links = feed.explode_links(read_table(spark, data_dir, "product_records"))
    ids = dictionary.assign_dense_ids(dictionary.linked_keys(links))
    ids = ids.select("asin", "product_id", "is_user", "is_item")
    return write_table(ids, resolve_output_folder(spark, output_dir), "product_ids")


DENSE_PRODUCT_IDS_SQL = f"""
WITH {FEED_CTES}
SELECT asin, row_number() OVER (ORDER BY asin) - 1 AS product_id,
  asin IN (SELECT source FROM links) AS is_user, asin IN (SELECT target FROM links) AS is_item
FROM (SELECT source AS asin FROM links UNION SELECT target FROM links)
"""


def extend_id_dictionary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append newly linked products to the stored dictionary, preserving existing ids."""
    path = f"{resolve_output_folder(spark, output_dir)}/product_ids"
    table = VersionedTable(spark, path, SCHEMAS["product_ids"])
    table.commit(read_table(spark, data_dir, "product_ids"), version=0)

    stored_ids = table.read()
    links = feed.explode_links(read_table(spark, data_dir, "product_records"))
    new_ids = dictionary.assign_new_ids(stored_ids, dictionary.linked_keys(links))
    if not new_ids.isEmpty():
        table.commit(new_ids)
    existing_ids = stored_ids.select("asin", "product_id", F.lit(False).alias("is_new"))
    return existing_ids.unionByName(new_ids.withColumn("is_new", F.lit(True)))


EXTENDED_DICTIONARY_SQL = f"""
WITH {FEED_CTES}
SELECT asin, product_id, false AS is_new FROM product_ids
UNION ALL
SELECT asin,
  (SELECT coalesce(max(product_id), -1) FROM product_ids) + row_number() OVER (ORDER BY asin), true
FROM (SELECT source AS asin FROM links UNION SELECT target FROM links)
ANTI JOIN product_ids USING (asin)
"""


def merge_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed's catalog into the stored one, which the first run builds from the dump."""
    path = f"{resolve_output_folder(spark, output_dir)}/catalog"
    schema = "asin string, title string, product_group string"
    table = VersionedTable(spark, path, schema, upsert_by("asin"))
    table.commit(
        dump.catalog(read_dump_records(spark, data_dir)).drop("record_count"), version=0
    )

    merged = materialize(
        catalog.upsert_catalog(table.read(), feed_catalog(spark, data_dir))
    )
    table.commit(
        merged.filter(F.col("status").isin("inserted", "updated")).drop("status")
    )
    return merged


MERGED_CATALOG_SQL = f"""
WITH {DUMP_CTES}, {FEED_CTES}
SELECT asin, coalesce(f.title, d.title) AS title,
  coalesce(f.product_group, d.product_group) AS product_group,
  CASE WHEN d.title IS NULL THEN 'inserted' WHEN f.title IS NULL THEN 'kept'
    WHEN d.title = f.title AND d.product_group = f.product_group THEN 'unchanged'
    ELSE 'updated' END AS status
FROM dump_catalog d FULL JOIN feed_catalog f USING (asin)
"""


def group_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each group: size, missing titles, and products lacking outgoing or incoming links."""
    return catalog.group_profile(
        feed_catalog(spark, data_dir), read_feed_links(spark, data_dir)
    )


GROUP_PROFILE_SQL = f"""
WITH {FEED_CTES},
products AS (
  SELECT *,
    (SELECT count(*) FROM links WHERE source = c.asin) AS outgoing,
    (SELECT count(*) FROM links WHERE target = c.asin) AS incoming,
    (SELECT count(*) FROM links ANTI JOIN feed_catalog t ON t.asin = target WHERE source = c.asin)
      AS dangling
  FROM feed_catalog c)
SELECT product_group, count(*) AS products, count(*) FILTER (title = 'N/A') AS untitled,
  count(DISTINCT nullif(title, 'N/A')) AS distinct_titles,
  count(*) FILTER (outgoing = 0) AS never_source, count(*) FILTER (incoming = 0) AS never_target,
  sum(outgoing)::BIGINT AS links, sum(dangling)::BIGINT AS dangling_links
FROM products GROUP BY ALL
"""


def dangling_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find link targets that were never crawled, with link and purchase counts to prioritize by."""
    return catalog.dangling_targets(
        feed_catalog(spark, data_dir),
        read_feed_links(spark, data_dir),
        read_table(spark, data_dir, "purchases"),
    )


DANGLING_TARGETS_SQL = f"""
WITH {FEED_CTES}
SELECT target AS asin, count(*) AS sources, min(source) AS first_source,
  (SELECT count(DISTINCT purchase_id) FROM purchases p WHERE p.asin = target) AS purchase_lines
FROM links ANTI JOIN feed_catalog c ON c.asin = target GROUP BY target
"""


def link_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect links added or removed between consecutive crawls of a product."""
    return feed.detect_link_changes(read_table(spark, data_dir, "product_records"))


LINK_CHANGES_SQL = f"""
WITH {FEED_CTES},
sequenced AS (
  SELECT *, lag(similar_asins) OVER (PARTITION BY asin ORDER BY record_id) AS previous FROM visits),
now AS (SELECT record_id, unnest(similar_asins) AS target_asin FROM sequenced),
earlier AS (SELECT record_id, unnest(previous) AS target_asin FROM sequenced),
changes AS (
  SELECT *, 'added' AS change FROM (FROM now EXCEPT FROM earlier)
  UNION ALL
  SELECT *, 'removed' FROM (FROM earlier EXCEPT FROM now))
SELECT record_id, asin AS source_asin, target_asin, change, crawled_at
FROM changes JOIN visits USING (record_id) WHERE target_asin <> ''
"""

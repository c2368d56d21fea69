"""Crawl feed transformations. Each row is a product page visit; a higher ``record_id`` is newer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartweave.functions.text import fill_missing, has_text
from cartweave.operators.joins import join_lookup
from cartweave.operators.ordering import with_preceding_max, range_bucket_id


def valid_similar_asins() -> Column:
    """Return ``similar_asins`` in order, without null or empty entries. The result is never null."""
    return F.coalesce(F.array_remove(F.array_compact("similar_asins"), ""), F.array())


def catalog(records: DataFrame) -> DataFrame:
    """Return one ``(asin, title, product_group)`` per ASIN, with all fields from its latest visit."""
    return _get_latest_records(records, *_catalog_fields())


def get_latest_pages(records: DataFrame) -> DataFrame:
    """Return the catalog with each latest visit's ID, time and similar list. Supports streaming."""
    similar_asins = valid_similar_asins().alias("similar_asins")
    return _get_latest_records(
        records, "record_id", "crawled_at", *_catalog_fields(), similar_asins
    )


def explode_links(records: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode each visit's similar list into ``(source_asin, target_asin)``, keeping duplicates."""
    entries = records.filter(has_text("asin")).select(
        *extra_cols,
        F.col("asin").alias("source_asin"),
        F.explode("similar_asins").alias("target_asin")
    )
    return entries.filter(has_text("target_asin"))


def links(records: DataFrame) -> DataFrame:
    """Return the distinct directed links across all visits, including self-links."""
    return explode_links(records).distinct()


def compute_link_frequencies(records: DataFrame) -> DataFrame:
    """Rate each link by occurrence count, adding its visit share and first and last seen times."""
    visits = records.filter(has_text("asin")).dropDuplicates(["record_id"])
    link_stats = (
        explode_links(visits, "record_id", "crawled_at")
        .groupBy("record_id", "crawled_at", "source_asin", "target_asin")
        .agg(F.count("*").alias("mentions"))
        .groupBy("source_asin", "target_asin")
        .agg(
            F.sum("mentions").cast("double").alias("rating"),
            F.count("*").alias("listing_visits"),
            F.min("crawled_at").alias("first_seen"),
            F.max("crawled_at").alias("last_seen"),
        )
    )
    visit_counts = records.groupBy(F.col("asin").alias("source_asin")).agg(
        F.count_distinct("record_id").alias("visits")
    )
    return join_lookup(link_stats, visit_counts, "source_asin").select(
        "source_asin",
        "target_asin",
        "rating",
        (F.col("listing_visits") / F.col("visits")).alias("visit_share"),
        "first_seen",
        "last_seen",
    )


def detect_link_changes(records: DataFrame) -> DataFrame:
    """Return the targets ``added`` or ``removed`` in each visit since the product's previous visit."""
    targets = F.array_distinct(valid_similar_asins()).alias("targets")
    visits = records.filter(has_text("asin")).select(
        "asin", "record_id", "crawled_at", targets
    )
    visits_with_previous = with_preceding_max(
        visits.distinct(),
        keys=["asin"],
        order=["record_id"],
        chunk=range_bucket_id(records, "record_id"),
        value=F.struct("record_id", "targets"),
        name="previous",
    )
    previous_targets = F.coalesce("previous.targets", F.array())
    changes = F.create_map(
        F.lit("added"),
        F.array_except("targets", previous_targets),
        F.lit("removed"),
        F.array_except(previous_targets, "targets"),
    )
    return visits_with_previous.select(
        "*", F.explode(changes).alias("change", "changed")
    ).select(
        "record_id",
        F.col("asin").alias("source_asin"),
        F.explode("changed").alias("target_asin"),
        "change",
        "crawled_at",
    )


def _catalog_fields() -> list[Column]:
    return [fill_missing(name).alias(name) for name in ("title", "product_group")]


def _get_latest_records(records: DataFrame, *fields: Column | str) -> DataFrame:
    return (
        records.filter(has_text("asin"))
        .groupBy("asin")
        .agg(F.max_by(F.struct(*fields), "record_id").alias("newest"))
        .select("asin", "newest.*")
    )

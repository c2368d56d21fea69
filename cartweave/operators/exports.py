"""Convert ranked recommendations ``(user_id, rank, item_id, score)`` for serving and export."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartweave.functions.text import MISSING, fill_missing
from cartweave.operators.dictionary import with_key
from cartweave.operators.joins import join_lookup
from cartweave.operators.ordering import collect_ranked_list, top_k_per_group


def flatten_lists(rec_lists: DataFrame) -> DataFrame:
    """Explode each user's recommendation list into one ranked row per entry."""
    entries = rec_lists.select(
        "user_id", F.posexplode("recommendations").alias("index", "entry")
    )
    return entries.select(
        "user_id",
        (F.col("index") + 1).alias("rank"),
        "entry.item_id",
        F.col("entry.rating").cast("double").alias("score"),
    )


def nest_lists(ranked_recs: DataFrame) -> DataFrame:
    """Return the serving format: one row per user with ``recommendations`` in rank order."""
    entry = F.struct("item_id", F.col("score").cast("float").alias("rating"))
    return ranked_recs.groupBy("user_id").agg(
        collect_ranked_list(entry).alias("recommendations")
    )


def decode_items(ranked_recs: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add each item's key as ``asin``, using ``MISSING`` for unknown IDs."""
    return with_key(ranked_recs, dictionary, "item_id", "asin", "left").fillna(
        MISSING, ["asin"]
    )


def describe_items(
    ranked_recs: DataFrame, dictionary: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Add each item's key, title and group, using ``MISSING`` for unknown values."""
    decoded = with_key(ranked_recs, dictionary, "item_id", "asin", "left")
    enriched = join_lookup(
        decoded, catalog.select("asin", "title", "product_group"), "asin", "left"
    )
    return enriched.fillna(MISSING, ["asin", "title", "product_group"])


def export_rows(
    ranked_recs: DataFrame, dictionary: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return every recommendation in the export schema, plus its ``rank``."""
    return describe_items(ranked_recs, dictionary, catalog).select(
        F.col("user_id").alias("userId"),
        "rank",
        F.col("item_id").alias("itemId"),
        F.col("asin").alias("ASIN"),
        F.col("title").alias("Title"),
        F.col("product_group").alias("Group"),
        F.col("score").alias("PredictedRating"),
    )


def to_dashboard_columns(export: DataFrame) -> DataFrame:
    """Rename export columns to match the report schema."""
    return export.withColumnsRenamed(
        {
            "userId": "user_id",
            "itemId": "item_id",
            "ASIN": "asin",
            "Title": "title",
            "Group": "product_group",
            "PredictedRating": "predicted_rating",
        }
    )


def decode_recommendation_lists(
    rec_lists: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Return ``(asin, position, rec_asin)`` rows, dropping unknown IDs and self-recommendations."""
    entries = flatten_lists(rec_lists).filter("user_id <> item_id")
    entries = with_key(entries, dictionary, "user_id", "asin")
    entries = with_key(entries, dictionary, "item_id", "rec_asin")
    return entries.select("asin", F.col("rank").alias("position"), "rec_asin")


def follow_ups(served_recs: DataFrame, catalog: DataFrame, k: int = 3) -> DataFrame:
    """Return each product's top ``k`` served recommendations as ``(asin, rank, rec_asin, title)``."""
    titles = catalog.select(F.col("asin").alias("rec_asin"), "title")
    top_recs = join_lookup(
        top_k_per_group(served_recs, ["asin"], ["position"], k),
        titles,
        "rec_asin",
        "left",
    )
    return top_recs.select(
        "asin", "rank", "rec_asin", fill_missing("title").alias("title")
    )


def backfill_recommendations(
    catalog: DataFrame, served_recs: DataFrame, sales: DataFrame, k: int = 10
) -> DataFrame:
    """Return up to ``k`` catalog items per product: its served list, then its group's best sellers."""
    catalog_recs = join_lookup(
        served_recs, catalog.select(F.col("asin").alias("rec_asin")), "rec_asin"
    )
    model_recs = (
        top_k_per_group(catalog_recs, ["asin"], ["position"], k)
        .groupBy("asin")
        .agg(collect_ranked_list("rec_asin").alias("from_model"))
    )
    # An excluded best seller is the product itself or already recommended, so k + 1 are enough.
    sales_order = [F.desc("purchase_lines"), "asin"]
    best_sellers = (
        top_k_per_group(
            catalog.join(sales, "asin"), ["product_group"], sales_order, k + 1
        )
        .groupBy("product_group")
        .agg(collect_ranked_list("asin").alias("best_sellers"))
    )
    products = catalog.join(model_recs, "asin", "left")
    products = join_lookup(products, best_sellers, "product_group", "left")

    model_asins = F.coalesce("from_model", F.array())
    excluded_asins = F.array_append(model_asins, F.col("asin"))
    fallback_asins = F.array_except(
        F.coalesce("best_sellers", F.array()), excluded_asins
    )
    rec_asins = F.slice(F.concat(model_asins, fallback_asins), 1, k)
    return products.select(
        "*", F.posexplode(rec_asins).alias("index", "rec_asin")
    ).select(
        "asin",
        (F.col("index") + 1).alias("rank"),
        "rec_asin",
        F.when(F.col("index") < F.size(model_asins), "model")
        .otherwise("fallback")
        .alias("origin"),
    )

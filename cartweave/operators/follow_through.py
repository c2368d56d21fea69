"""Measure how often products linked from a crawled page were bought with that page's product."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartweave.functions.text import has_text
from cartweave.operators.feed import valid_similar_asins
from cartweave.operators.holdout import dated_baskets
from cartweave.operators.joins import join_lookup
from cartweave.operators.ordering import with_preceding_max, range_bucket_id
from cartweave.workspace import materialize

_LINK_KEYS = ["source_asin", "target_asin"]


def compute_follow_through_rates(purchases: DataFrame, records: DataFrame) -> DataFrame:
    """Count the source's baskets while each link was ``shown``, and those with the target (``followed``).

    A basket takes the timestamp of its first line. The active page is the record with the highest
    ID crawled at or before that time, even if it has no links. Baskets are counted per page before
    its link list is exploded.
    """
    targets = F.array_except(valid_similar_asins(), F.array("asin")).alias("targets")
    visits = records.filter(has_text("asin") & F.isnotnull("crawled_at")).select(
        "record_id", "asin", F.unix_micros("crawled_at").alias("time"), targets
    )
    pages = materialize(visits.distinct())
    basket_items = dated_baskets(purchases).withColumn(
        "time", F.unix_micros("ordered_at")
    )
    impressions = materialize(_join_pages_as_of(basket_items, pages))

    page_links = pages.select("record_id", "asin", F.explode("targets")).toDF(
        "record_id", *_LINK_KEYS
    )
    shown = join_lookup(
        page_links, impressions.groupBy("record_id").count(), "record_id"
    )
    followed = _match_purchased_targets(
        impressions, page_links.drop("source_asin"), basket_items
    )
    return (
        shown.selectExpr(*_LINK_KEYS, "count AS shown", "0L AS followed")
        .union(followed.selectExpr("asin", "target_asin", "0L", "1L"))
        .groupBy(*_LINK_KEYS)
        .agg(F.sum("shown").alias("shown"), F.sum("followed").alias("followed"))
        .withColumn("follow_rate", F.col("followed") / F.col("shown"))
    )


def _join_pages_as_of(basket_items: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the basket items whose active page has links, with its ``record_id`` and ``list_size``.

    Visits and sales are unioned into one row per product and timestamp, then bucketed by time range.
    This avoids a many-to-many join and distributes a best seller's history across many tasks.
    """
    page = F.struct("record_id", F.size("targets").alias("list_size")).alias("page")
    timeline = materialize(
        pages.select("asin", "time", page)
        .unionByName(basket_items.select("asin", "time"), allowMissingColumns=True)
        .groupBy("asin", "time")
        .agg(F.max("page").alias("page"))
    )
    time_bucket = range_bucket_id(timeline, "time")
    active_pages = (
        with_preceding_max(
            timeline, ["asin"], ["time"], time_bucket, F.col("page"), "earlier"
        )
        .withColumn("page", F.greatest("page", "earlier"))
        .filter("page.list_size > 0")
    )
    return join_lookup(basket_items, active_pages, ["asin", "time"]).select(
        "order_id", "asin", "basket_size", "page.*"
    )


def _match_purchased_targets(
    impressions: DataFrame, page_links: DataFrame, basket_items: DataFrame
) -> DataFrame:
    """Return one row per impression and ``target_asin`` found both on its page and in its basket.

    The smaller side is expanded and semi-joined to the other, so the fan-out of each impression
    is bounded by the smaller of its link list size and its basket size.
    """
    purchased_items = basket_items.filter("basket_size > 1").selectExpr(
        "order_id", "asin AS target_asin"
    )
    impressions = impressions.filter("basket_size > 1")
    page_candidates = join_lookup(
        impressions.filter("list_size <= basket_size"), page_links, "record_id"
    )
    basket_candidates = join_lookup(
        impressions.filter("list_size > basket_size"), purchased_items, "order_id"
    )
    return join_lookup(
        page_candidates, purchased_items, ["order_id", "target_asin"], "left_semi"
    ).unionByName(
        join_lookup(
            basket_candidates, page_links, ["record_id", "target_asin"], "left_semi"
        )
    )

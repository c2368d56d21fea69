"""Evaluate recommendation lists: ranking metrics, coverage and churn."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartweave.operators.exports import flatten_lists
from cartweave.operators.ratings import USER_ITEM_KEYS, filter_valid_ratings


def compute_ranking_metrics(
    rec_lists: DataFrame, ratings: DataFrame, cutoffs: Sequence[int] = (1, 5, 10)
) -> DataFrame:
    """Compute mean precision, recall, hit rate, MRR and NDCG at each cutoff ``k``.

    An item is relevant to a user who has rated it. Only users with a recommendation list (even an
    empty one) and at least one relevant item are included.
    """
    ranked_recs = flatten_lists(rec_lists).filter(F.col("rank") <= max(cutoffs))
    user_hits = (
        filter_valid_ratings(ratings)
        .select(*USER_ITEM_KEYS)
        .distinct()
        .join(ranked_recs, list(USER_ITEM_KEYS), "left")
        .groupBy("user_id")
        .agg(F.count("*").alias("relevant"), F.collect_list("rank").alias("hit_ranks"))
        .join(rec_lists, "user_id", "left_semi")
    )
    return user_hits.agg(F.array(*map(_metrics_at_k, cutoffs)).alias("rows")).select(
        F.inline("rows")
    )


def _metrics_at_k(k: int) -> Column:
    hits = F.filter("hit_ranks", lambda rank: rank <= k)
    dcg = F.aggregate(hits, F.lit(0.0), lambda acc, rank: acc + 1 / F.log2(rank + 1))
    ideal_dcgs = F.lit(
        list(accumulate(1 / math.log2(rank + 1) for rank in range(1, k + 1)))
    )
    user_metrics = {
        "precision": F.size(hits) / k,
        "recall": F.size(hits) / F.col("relevant"),
        "hit_rate": F.signum(F.size(hits)),
        "mrr": F.coalesce(1 / F.array_min(hits), F.lit(0.0)),
        "ndcg": dcg
        / F.element_at(ideal_dcgs, F.least("relevant", F.lit(k)).cast("int")),
    }
    mean_metrics = [F.avg(value).alias(name) for name, value in user_metrics.items()]
    return F.struct(
        F.lit(k).alias("k"), F.count("*").alias("user_count"), *mean_metrics
    )


def coverage(
    rec_lists: DataFrame, dictionary: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Compute the share of products recommended and the Gini index of exposure per product group."""
    exposures = (
        flatten_lists(rec_lists)
        .groupBy(F.col("item_id").alias("product_id"))
        .agg(F.count("*").alias("exposure"))
        .join(dictionary, "product_id")
    )
    histogram = (
        catalog.join(exposures, "asin", "left")
        .fillna(0, ["exposure"])
        .groupBy("product_group", "exposure")
        .agg(F.count("*").alias("products"))
    )
    # The sum of pairwise differences adds each exposure once per less exposed product and subtracts
    # it once per more exposed one. A group with n slots has at most sqrt(2n) + 1 distinct exposures.
    group_window = Window.partitionBy("product_group")
    cumulative_products = F.sum("products").over(group_window.orderBy("exposure"))
    gini_weight = (
        2 * cumulative_products
        - F.col("products")
        - F.sum("products").over(group_window)
    )
    return (
        histogram.withColumn("slots", F.col("exposure") * F.col("products"))
        .withColumn("differences", F.col("slots").cast("decimal(38, 0)") * gini_weight)
        .groupBy("product_group")
        .agg(
            F.sum("products").alias("products"),
            F.expr("sum(if(exposure > 0, products, 0))").alias("recommended"),
            F.sum("slots").alias("slots"),
            F.sum("differences").cast("double").alias("differences"),
        )
        .selectExpr(
            "product_group",
            "products",
            "recommended",
            "recommended / products AS coverage",
            "slots",
            "try_divide(differences / products, slots) AS gini",
        )
    )


def compute_churn(rec_lists: DataFrame, past_exports: DataFrame) -> DataFrame:
    """Count the items kept, added and dropped in each user's served list relative to past exports."""
    served_recs = rec_lists.select(
        "user_id", F.explode_outer("recommendations.item_id"), F.lit(True)
    )
    entries = served_recs.toDF(*USER_ITEM_KEYS, "is_new").union(
        past_exports.select(*USER_ITEM_KEYS, F.lit(False))
    )
    return (
        entries.groupBy(*USER_ITEM_KEYS)
        .agg(
            F.expr("bool_or(is_new AND item_id IS NOT NULL) AS in_new"),
            F.expr("bool_or(NOT is_new) AS in_old"),
        )
        .groupBy("user_id")
        .agg(
            F.expr("count_if(in_new AND in_old) AS kept"),
            F.expr("count_if(in_new AND NOT in_old) AS added"),
            F.expr("count_if(in_old AND NOT in_new) AS dropped"),
        )
        .withColumn("overlap", F.expr("try_divide(kept, kept + added + dropped)"))
    )

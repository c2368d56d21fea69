"""Model-free recommendations ranked by two-hop path counts over purchases and product links."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartweave.functions.numbers import ceil_div, hash_bucket, total
from cartweave.operators.hubs import Hubs, hub_shortlists, masks
from cartweave.operators.joins import join_lookup
from cartweave.operators.journeys import sequenced_orders
from cartweave.operators.ordering import top_k_per_group
from cartweave.operators.sharding import estimate_aggregation_tasks
from cartweave.workspace import materialize

# Candidate pruning saves no work for a product with fewer links than this, regardless of fan-in.
MIN_HUB_LINKS = 64


def find_customer_neighbors(
    purchases: DataFrame, links: DataFrame, k: int = 10
) -> DataFrame:
    """Return each customer's top ``k`` unpurchased products by link count from their purchases."""
    owned = materialize(purchases.select("customer_code", "asin").dropna().distinct())
    path_counts = _count_unowned_paths(owned, materialize(links), k)
    return _select_top_targets(path_counts, k).toDF(
        "customer_code", "rank", "rec_asin", "votes"
    )


def find_two_hop_neighbors(links: DataFrame, k: int = 10) -> DataFrame:
    """Return each product's top ``k`` two-hop neighbors by path count, excluding direct targets."""
    links = materialize(links.filter("source_asin <> target_asin"))
    path_counts = _count_unowned_paths(links, links, k + 1).filter("owner <> target")
    return _select_top_targets(path_counts, k).toDF("asin", "rank", "rec_asin", "paths")


def find_next_order_neighbors(purchases: DataFrame, k: int = 10) -> DataFrame:
    """For each product, return the ``k`` others most often bought in the same customer's next order.

    ``share`` is ``transitions`` divided by the number of the product's orders that have a next order.
    """
    order_items = materialize(sequenced_orders(purchases))
    previous_items = order_items.filter("NOT is_last").selectExpr(
        "asin AS owner", "position AS via"
    )
    next_items = order_items.filter("NOT is_first").selectExpr(
        "position - 1 AS via", "asin AS target"
    )
    # Request one extra candidate, because a repurchased product appears among its own candidates.
    path_counts = _count_candidate_paths(
        previous_items, next_items, depth=F.lit(k + 1)
    ).filter("owner <> target")
    return join_lookup(
        _select_top_targets(path_counts, k),
        previous_items.groupBy("owner").count(),
        "owner",
    ).selectExpr(
        "owner AS asin",
        "rank",
        "target AS rec_asin",
        "paths AS transitions",
        "paths / count AS share",
    )


def _select_top_targets(path_counts: DataFrame, k: int) -> DataFrame:
    ranked = top_k_per_group(path_counts, ["owner"], [F.desc("paths"), "target"], k)
    return ranked.select("owner", "rank", "target", "paths")


def _count_unowned_paths(owned: DataFrame, links: DataFrame, k: int) -> DataFrame:
    """Return exact ``(owner, target, paths)`` counts for every unowned top-``k`` candidate."""
    owned = owned.toDF("owner", "via")
    links = links.toDF("via", "target")
    # Each owned product may occupy one candidate slot before it is filtered out.
    return _count_candidate_paths(owned, links, depth=F.count("*") + k, unowned=True)


def _count_candidate_paths(
    owned: DataFrame, links: DataFrame, depth: Column, unowned: bool = False
) -> DataFrame:
    """Return exact ``(owner, target, paths)`` counts for each owner's top-``depth`` candidates.

    ``depth`` is an aggregate over the owner's rows in ``owned``. Paths are shuffled once, with the
    partition count sized to their volume. Only skewed owners are salted (by ``lane``), so ranking
    reduces most owners to their top targets within the partition that counted them.
    """
    join_sizes = materialize(_compute_join_sizes(owned, links))
    hubs = Hubs.find(join_sizes.filter(F.col("fan_out") >= MIN_HUB_LINKS), "via")
    owner_aggs = F.count("*").alias("size"), depth.alias("depth")
    owner_stats = materialize(owned.groupBy("owner").agg(*owner_aggs))
    paths = _expand_paths(owned, links, hubs, owner_stats.select("owner", "depth"))
    paths = paths.withColumn("is_owned", F.lit(False))
    if unowned:
        paths = paths.union(owned.selectExpr("owner", "via", "0", "0", "true"))

    (non_hub_path_count,) = hubs.outside(join_sizes).agg(total("paths")).first()
    owned_count, candidate_slots = owner_stats.agg(
        total("size"), total("depth")
    ).first()
    num_partitions = estimate_aggregation_tasks(
        owned.sparkSession, non_hub_path_count + owned_count + candidate_slots
    )
    num_salts = ceil_div(F.col("size"), owned_count // (4 * num_partitions) + 1).alias(
        "lanes"
    )
    skewed_owners = owner_stats.select("owner", num_salts).filter("lanes > 1")
    return (
        paths.join(F.broadcast(skewed_owners), "owner", "left")
        .withColumn("lane", hash_bucket(F.coalesce("lanes", F.lit(1)), "target"))
        .repartition(num_partitions, "owner", "lane")
        .groupBy("owner", "lane", "target")
        .agg(
            F.expr("sum(paths) + max(hub_paths) AS paths"),
            F.expr("any(is_owned) AS is_owned"),
        )
        .filter("NOT is_owned")
        .select("owner", "target", "paths")
    )


def _expand_paths(
    owned: DataFrame, links: DataFrame, hubs: Hubs, depths: DataFrame
) -> DataFrame:
    """Return one ``(owner, target, paths, hub_paths)`` row per non-hub path or hub candidate pair."""
    path_exprs = ("owner", "target", "1 AS paths")
    if not hubs:
        return join_lookup(owned, links, "via").selectExpr(
            *path_exprs, "0 AS hub_paths"
        )
    hub_links = hubs.members(links)
    owner_masks, hub_candidates = hub_shortlists(
        join_lookup(hubs.members(owned), depths, "owner"), hub_links
    )
    target_masks = masks(hub_links, "target").toDF("target", "target_mask")
    first_hops = join_lookup(hubs.outside(owned), owner_masks, "owner", "left")
    second_hops = join_lookup(hubs.outside(links), target_masks, "target", "left")
    hub_paths_expr = (
        "coalesce(array_size(array_intersect(mask, target_mask)), 0) AS hub_paths"
    )
    non_hub_paths = join_lookup(first_hops, second_hops, "via").selectExpr(
        *path_exprs, hub_paths_expr
    )
    return non_hub_paths.union(
        hub_candidates.selectExpr("owner", "target", "0", "hub_paths")
    )


def _compute_join_sizes(owned: DataFrame, links: DataFrame) -> DataFrame:
    fan_in = owned.groupBy("via").agg(F.count("*").cast("double").alias("fan_in"))
    fan_out = links.groupBy("via").agg(F.count("*").alias("fan_out"))
    return fan_out.join(fan_in, "via").withColumn(
        "paths", F.col("fan_in") * F.col("fan_out")
    )

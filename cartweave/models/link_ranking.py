"""AUC evaluation on held-out links, since error on all-ones ratings cannot measure ranking quality.

A test link's *negatives* are all trained items except its source, its target and the source's
training targets. Its AUC is the fraction of negatives scored below its target; ties count as half.

Scoring every negative would cost O(links * items). Instead, items are hashed into buckets
(*panels*), and each link is scored against enough panels to cover ``SAMPLED_NEGATIVES`` negatives:
one, unless its source links to much of the catalog. By the Dvoretzky-Kiefer-Wolfowitz inequality,
all AUC estimates for a source are then within 0.05 of their true values with a probability of about
99.9%. With fewer negatives than that, they are exact.
"""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartweave.functions.kernels import to_matrix
from cartweave.functions.numbers import ceil_div, hash_bucket
from cartweave.models import als
from cartweave.models.factors import FactorModel
from cartweave.models.settings import DEFAULT_SETTINGS, AlsSettings
from cartweave.operators.joins import join_lookup
from cartweave.operators.ratings import USER_ITEM_KEYS, TEST, TRAIN, filter_split
from cartweave.operators.sharding import MAX_TASKS
from cartweave.workspace import materialize

PANEL_ITEMS = 2_000
SAMPLED_NEGATIVES = 1_500
# A task holds one panel and about this many links at a time.
TILE_LINKS = 4_000

_LINKS_PER_BATCH = 128
# Relative tolerance for floating-point differences caused by summation order in dot products.
_ROUNDING_TOLERANCE = 1e-13
_TILE_KEY = ["panel", "tile"]


def fit_candidate_models(
    train: DataFrame, output_dir: str, settings: AlsSettings = DEFAULT_SETTINGS
) -> dict[str, FactorModel]:
    """Fit and save explicit ALS, implicit ALS and a rank-1 popularity baseline, keyed by name."""
    models = {
        name: als.fit(train, replace(settings, implicit=implicit)).save(
            f"{output_dir}/{name}"
        )
        for name, implicit in (("explicit", False), ("implicit", True))
    }
    users = (
        train.select("user_id").distinct().withColumn("features", F.array(F.lit(1.0)))
    )
    items = train.groupBy("item_id").agg(
        F.array(F.count("*").cast("double")).alias("features")
    )
    return models | {
        "popularity": FactorModel(users, items).save(f"{output_dir}/popularity")
    }


def with_auc(links: DataFrame, models: dict[str, FactorModel], seed: int) -> DataFrame:
    """Add ``<name>_auc`` to distinct train/test links, for each model fitted on the train split.

    The AUC is null for training links, cold-start users and items, and links with no negatives.
    """
    users = _combine_factor_tables(
        {name: model.users for name, model in models.items()}, "user_id"
    )
    items = _combine_factor_tables(
        {name: model.items for name, model in models.items()}, "item_id"
    )
    items = materialize(items)
    item_count = items.count()
    panel_count = max(1, item_count // PANEL_ITEMS)
    panel = hash_bucket(panel_count, F.lit(seed), "item_id").alias("panel")

    train = filter_split(links, TRAIN)
    negative_count = F.greatest(item_count - F.count("*") - 2, F.lit(1))
    panels_needed = F.least(
        F.ceil(SAMPLED_NEGATIVES * panel_count / negative_count), F.lit(panel_count)
    ).cast("int")
    users = materialize(
        users.join(
            train.groupBy("user_id").agg(panels_needed.alias("depth")), "user_id"
        )
    )
    multi_panel_users = users.filter("depth > 1").select("user_id", "depth")
    train_targets = (
        join_lookup(
            train.select(*USER_ITEM_KEYS, panel), multi_panel_users, "user_id", "left"
        )
        .filter("panel < coalesce(depth, 1)")
        .groupBy("user_id", "panel")
        .agg(F.collect_list("item_id").alias("known"))
    )
    test_links = join_lookup(
        join_lookup(
            filter_split(links, TEST).select(*USER_ITEM_KEYS), users, "user_id"
        ),
        items,
        "item_id",
    )
    test_links = test_links.withColumn(
        "panel", F.explode(F.sequence(F.lit(0), F.col("depth") - 1))
    )
    test_links = materialize(
        join_lookup(test_links, train_targets, ["user_id", "panel"], "left")
    )

    counts = _count_outranked_negatives(
        test_links, items.select("*", panel), list(models)
    )
    auc_columns = (
        F.try_divide(F.sum(name), F.sum("rivals")).alias(f"{name}_auc")
        for name in models
    )
    return join_lookup(
        links, counts.groupBy(*USER_ITEM_KEYS).agg(*auc_columns), USER_ITEM_KEYS, "left"
    )


def auc_report(scored: DataFrame, methods: list[str]) -> DataFrame:
    """Return each method's ``mean_auc`` and its counts of measured and dropped test links."""
    summaries = (
        F.struct(
            F.lit(method).alias("method"),
            F.avg(f"{method}_auc").alias("mean_auc"),
            F.count(f"{method}_auc").alias("measured_links"),
            F.count_if(F.isnull(f"{method}_auc")).alias("dropped_links"),
        )
        for method in methods
    )
    return (
        filter_split(scored, TEST)
        .agg(F.array(*summaries).alias("all"))
        .select(F.inline("all"))
    )


def _combine_factor_tables(tables: dict[str, DataFrame], key: str) -> DataFrame:
    """Join the factor tables on ``key``, naming each vector column ``<name>_<key>``."""
    joined, *others = (
        table.toDF(key, f"{name}_{key}") for name, table in tables.items()
    )
    for table in others:
        joined = joined.join(table, key)
    return joined


def _count_outranked_negatives(
    test_links: DataFrame, items: DataFrame, methods: list[str]
) -> DataFrame:
    """Count negatives (``rivals``) per link and panel, and those each method ranks below the target."""

    def score_tile(links: pa.Table, panel: pa.Table) -> pa.Table:
        counts = {name: np.zeros(len(links)) for name in ("rivals", *methods)}
        if len(panel):
            item_ids = panel["item_id"].combine_chunks()
            item_factors = {
                name: to_matrix(panel[f"{name}_item_id"]).T for name in methods
            }
            for start in range(0, len(links), _LINKS_PER_BATCH):
                rows = slice(start, start + _LINKS_PER_BATCH)
                is_negative = build_negative_mask(links[rows], item_ids)
                counts["rivals"][rows] = is_negative.sum(axis=1)
                for name in methods:
                    counts[name][rows] = count_outranked(
                        links[rows], name, item_factors[name], is_negative
                    )
        return pa.table(
            {"user_id": links["user_id"], "item_id": links["item_id"], **counts}
        )

    def build_negative_mask(links: pa.Table, item_ids: pa.Array) -> np.ndarray:
        source, target = (np.asarray(links[key])[:, None] for key in USER_ITEM_KEYS)
        is_negative = (np.asarray(item_ids) != source) & (
            np.asarray(item_ids) != target
        )
        train_targets = links["known"].combine_chunks()
        row_indices = np.repeat(
            np.arange(len(links)), pc.list_value_length(train_targets).fill_null(0)
        )
        is_negative[
            row_indices, np.asarray(pc.index_in(train_targets.flatten(), item_ids))
        ] = False
        return is_negative

    def count_outranked(
        links: pa.Table, name: str, item_factors: np.ndarray, is_negative: np.ndarray
    ) -> np.ndarray:
        source, target = (to_matrix(links[f"{name}_{key}"]) for key in USER_ITEM_KEYS)
        terms = source * target
        margin = terms.sum(axis=1, keepdims=True) - source @ item_factors
        tolerance = _ROUNDING_TOLERANCE * np.abs(terms).sum(axis=1, keepdims=True)
        return (
            ((margin > tolerance) & is_negative).sum(axis=1)
            + ((margin >= -tolerance) & is_negative).sum(axis=1)
        ) / 2

    tile_count = ceil_div(F.count("*"), TILE_LINKS).alias("tiles")
    tiles_per_panel = materialize(test_links.groupBy("panel").agg(tile_count))
    partition_count = min(
        tiles_per_panel.agg(F.sum("tiles")).first()[0] or 1, MAX_TASKS
    )
    salted_links = join_lookup(test_links, tiles_per_panel, "panel").withColumn(
        "tile", hash_bucket(F.col("tiles"), *USER_ITEM_KEYS)
    )
    tile_ids = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    replicated_items = join_lookup(items, tiles_per_panel, "panel").withColumn(
        "tile", tile_ids
    )
    left, right = (
        df.drop("tiles").repartition(partition_count, *_TILE_KEY).groupBy(*_TILE_KEY)
        for df in (salted_links, replicated_items)
    )
    counts_ddl = ", ".join(f"{name} double" for name in ("rivals", *methods))
    return left.cogroup(right).applyInArrow(
        score_tile, f"user_id bigint, item_id bigint, {counts_ddl}"
    )

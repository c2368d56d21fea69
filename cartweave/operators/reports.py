"""Build reporting tables for charts and dashboards from exported recommendations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartweave.functions.numbers import (
    DEFAULT_SEED,
    finite_or_null,
    is_finite,
    seeded_uniform,
)
from cartweave.functions.text import MISSING, chart_label, fill_missing
from cartweave.operators.joins import join_lookup
from cartweave.operators.ordering import top_k_overall
from cartweave.operators.ratings import USER_ITEM_KEYS
from cartweave.workspace import materialize

SCORE = "predicted_rating"


def export_sort_order() -> Column:
    """Return the sort key for export rows: by user, then by descending score."""
    score = finite_or_null(SCORE)
    item_id_desc = F.bitwise_not("item_id")
    return F.struct("user_id", score.isNull(), -score, item_id_desc, "product_group")


def count_title_groups(df: DataFrame, order: Column) -> DataFrame:
    """Count rows per title and group, recording the minimum ``order`` as ``first_row``."""
    return (
        _drop_missing_titles(df)
        .withColumn("product_group", fill_missing("product_group"))
        .groupBy("title", "product_group")
        .agg(F.count("*").alias("recommendations"), F.min(order).alias("first_row"))
    )


def count_titles(df: DataFrame, order: Column) -> DataFrame:
    """Count rows per title and label each title with a single group.

    A title that appears in multiple groups is assigned the group whose first row comes last
    in ``order``.
    """
    return (
        count_title_groups(df, order)
        .groupBy("title")
        .agg(
            F.sum("recommendations").alias("recommendations"),
            F.max_by("product_group", "first_row").alias("product_group"),
        )
        .withColumn("label", chart_label("title", "product_group"))
    )


def count_items_per_title(df: DataFrame) -> DataFrame:
    """Count the distinct items for each title."""
    return (
        _drop_missing_titles(df)
        .groupBy("title")
        .agg(F.count_distinct("item_id").alias("item_count"))
    )


def top_titles(df: DataFrame, order: Column, k: int = 10) -> DataFrame:
    """Return the ``k`` most recommended titles, with rank, group and chart label."""
    return top_k_overall(
        count_titles(df, order), [F.desc("recommendations"), "title"], k
    ).select(
        "rank",
        F.col("title").alias("Title"),
        F.col("product_group").alias("Group"),
        "label",
        "recommendations",
    )


def filter_by_titles(df: DataFrame, titles: DataFrame) -> DataFrame:
    """Return the rows whose title appears in a :func:`top_titles` report, for drill-down."""
    return join_lookup(df, titles.select("Title").toDF("title"), "title", "left_semi")


def sample_scores(
    df: DataFrame, sample_size: int = 1000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``sample_size`` rows with a finite score (or all if fewer) without replacement.

    Selects the rows with the smallest exponential draws. Duplicate rows hash identically, so their
    draws are generated in ascending order: with ``n`` duplicates remaining, the next increment
    is an exponential draw divided by ``n``. The sample does not depend on row order.
    """
    keys = (*USER_ITEM_KEYS, SCORE)

    def draw_increment(copy_index: Column) -> Column:
        return -F.log1p(-seeded_uniform(seed, *keys, copy_index)) / (
            F.col("count") - copy_index
        )

    row_counts = df.filter(is_finite(SCORE)).groupBy(*keys).count()
    candidates = row_counts.orderBy(draw_increment(F.lit(0)), *keys).limit(sample_size)
    max_copy_index = (F.least("count", F.lit(sample_size)) - 1).cast("int")
    draw = F.sum(draw_increment(F.col("copy"))).over(
        Window.partitionBy(*keys).orderBy("copy")
    )
    return (
        candidates.withColumn("copy", F.explode(F.sequence(F.lit(0), max_copy_index)))
        .withColumn("draw", draw)
        .orderBy("draw", *keys)
        .limit(sample_size)
        .select(*keys)
    )


def aggregate_score_cells(df: DataFrame) -> DataFrame:
    """Build the sparse score matrix with the count and mean of finite scores per user-item pair."""
    valid_scores = df.filter(is_finite(SCORE))
    return valid_scores.groupBy(*USER_ITEM_KEYS).agg(
        F.count("*").alias("row_count"), F.avg(SCORE).alias("score")
    )


def build_score_vectors(df: DataFrame) -> DataFrame:
    """Build one sparse vector per user, with ascending ``item_ids`` and their ``scores``."""
    cells = F.sort_array(F.collect_list(F.struct("item_id", "score"))).alias("cells")
    vectors = aggregate_score_cells(df).groupBy("user_id").agg(cells)
    return vectors.selectExpr(
        "user_id", "cells.item_id AS item_ids", "cells.score AS scores"
    )


def build_score_grid(
    df: DataFrame, sample_size: int = 1000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Build a zero-filled user-item grid from a sample, with at most ``sample_size ** 2`` cells."""
    cells = materialize(aggregate_score_cells(sample_scores(df, sample_size, seed)))
    item_ids = cells.agg(F.collect_set("item_id")).scalar()
    grid = cells.select("user_id").distinct().withColumn("item_axis", item_ids)
    return (
        grid.select("user_id", F.explode("item_axis").alias("item_id"))
        .join(
            cells.withColumnRenamed("row_count", "drawn_rows"),
            list(USER_ITEM_KEYS),
            "left",
        )
        .fillna(0, ["drawn_rows", "score"])
    )


def pivot_scores(
    df: DataFrame, sample_size: int = 1000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the same grid as :func:`build_score_grid`, pivoted to one column per item for heatmaps."""
    cells = materialize(aggregate_score_cells(sample_scores(df, sample_size, seed)))
    return cells.groupBy("user_id").pivot("item_id").sum("score").fillna(0.0)


def build_dashboard_rollup(df: DataFrame) -> DataFrame:
    """Aggregate recommendation count, reach and mean score per title, per group and overall."""
    filled = df.withColumns(
        {name: fill_missing(name) for name in ("product_group", "title")}
    )
    totals = filled.rollup("product_group", "title").agg(
        F.count("*").alias("recommendations"),
        F.count_distinct("user_id").alias("user_count"),
        F.count_distinct("item_id").alias("item_count"),
        F.avg(finite_or_null(SCORE)).alias("mean_score"),
    )
    level = (
        F.when(F.isnotnull("title"), "title")
        .when(F.isnotnull("product_group"), "group")
        .otherwise("all")
    )
    return totals.filter("recommendations > 0").select(level.alias("level"), "*")


def compute_score_quantiles(
    df: DataFrame,
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate score percentiles per product group, with relative rank error ``1 / accuracy``."""
    scores = F.percentile_approx(
        SCORE, [percentile / 100 for percentile in percentiles], accuracy
    )
    scores_by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "scores")
    return (
        df.filter(is_finite(SCORE))
        .groupBy(fill_missing("product_group").alias("product_group"))
        .agg(F.count("*").alias("row_count"), scores.alias("scores"))
        .select("*", F.explode(scores_by_percentile).alias("percentile", "score"))
        .select("product_group", "percentile", "row_count", "score")
    )


def _drop_missing_titles(df: DataFrame) -> DataFrame:
    return df.filter(~F.col("title").isin("", MISSING))

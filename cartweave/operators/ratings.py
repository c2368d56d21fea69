"""Build, split and profile rating matrices ``(user_id, item_id, rating)``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartweave.functions.numbers import DEFAULT_SEED, is_finite, seeded_uniform
from cartweave.operators.joins import join_lookup
from cartweave.operators.sharding import estimate_aggregation_tasks

USER_ITEM_KEYS = ("user_id", "item_id")
TRAIN = "train"
TEST = "test"


def filter_valid_ratings(ratings: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the rows with a finite rating. Duplicates are kept as separate observations."""
    return ratings.filter(is_finite("rating")).select(
        *USER_ITEM_KEYS, "rating", *extra_cols
    )


def build_unit_ratings(encoded_links: DataFrame) -> DataFrame:
    """Assign a rating of 1.0 to every link."""
    return encoded_links.withColumn("rating", F.lit(1.0))


def build_order_ratings(orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Count order lines (as ``rating``) and distinct orders for each customer and product."""
    customer_orders = orders.filter(F.isnotnull("o_custkey")).withColumnRenamed(
        "o_orderkey", "l_orderkey"
    )
    # Nearly every line is a unique pair, so both aggregations share partitions sized by line count.
    return (
        join_lookup(
            order_lines.filter(F.isnotnull("l_partkey")), customer_orders, "l_orderkey"
        )
        .repartition(
            estimate_aggregation_tasks(order_lines.sparkSession, order_lines.count()),
            "o_custkey",
            "l_partkey",
        )
        .groupBy("l_orderkey", "o_custkey", "l_partkey")
        .count()
        .groupBy(
            F.col("o_custkey").alias("user_id"), F.col("l_partkey").alias("item_id")
        )
        .agg(
            F.sum("count").cast("double").alias("rating"),
            F.count("*").alias("order_count"),
        )
    )


def with_split(
    df: DataFrame,
    keys: Sequence[Column | str] = USER_ITEM_KEYS,
    test_fraction: float = 0.2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a deterministic train/test ``split`` column based only on the keys and the seed."""
    is_test = seeded_uniform(seed, *keys) < test_fraction
    return df.withColumn("split", F.when(is_test, TEST).otherwise(TRAIN))


def filter_split(df: DataFrame, split: str) -> DataFrame:
    """Return the rows in the given split, dropping the ``split`` column."""
    return df.filter(F.col("split") == split).drop("split")


def profile_ratings(ratings: DataFrame) -> DataFrame:
    """Return matrix size, density and degree distribution, with one row each for users and items."""
    cells = ratings.groupBy(*USER_ITEM_KEYS).agg(
        F.bool_or(is_finite("rating")).alias("rated"),
        F.count_if(~is_finite("rating")).alias("unusable"),
    )
    histogram = (
        cells.select(explode_user_item_ids(), "rated", "unusable")
        .groupBy("side", "id")
        .agg(F.count_if("rated").alias("degree"), F.sum("unusable").alias("unusable"))
        .groupBy("side", "degree")
        .agg(
            F.count_if(F.col("degree") > 0).alias("ids"),
            F.sum("unusable").alias("unusable"),
        )
    )
    # A matrix of n cells has at most sqrt(2n) + 1 distinct degrees, so the windows stay small.
    side_window = Window.partitionBy("side")
    histogram = histogram.withColumns(
        {
            "ids_so_far": F.sum("ids").over(side_window.orderBy("degree")),
            "all": F.sum("ids").over(side_window),
        }
    )

    def compute_degree_percentile(percentile: int) -> Column:
        return F.min(
            F.when(
                F.col("ids_so_far") * 100 >= F.col("all") * percentile, F.col("degree")
            )
        )

    side_stats = histogram.groupBy("side").agg(
        F.sum("ids").alias("id_count"),
        F.sum(F.when(F.col("degree") == 1, F.col("ids")).otherwise(0)).alias(
            "single_cell_ids"
        ),
        compute_degree_percentile(50).alias("median_degree"),
        compute_degree_percentile(99).alias("p99_degree"),
        F.max("degree").alias("max_degree"),
        F.sum(F.col("degree") * F.col("ids")).alias("cells"),
        F.sum("unusable").alias("unusable_rows"),
    )
    matrix_stats = side_stats.filter("cells > 0").agg(
        F.collect_list(F.struct("*")).alias("sides"),
        F.product("id_count").alias("grid"),
    )
    return matrix_stats.select(F.inline("sides"), "grid").select(
        *side_stats.columns[:-1],
        (F.col("cells") / F.col("grid")).alias("density"),
        "unusable_rows"
    )


def explode_user_item_ids() -> Column:
    """Return a generator expression that unpivots user and item IDs into ``(side, id)`` rows."""
    return F.expr("stack(2, 'user', user_id, 'item', item_id)").alias("side", "id")

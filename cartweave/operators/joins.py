"""Joins that keep partitions balanced when join keys are skewed."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartweave.functions.numbers import hash_bucket

# Approximate number of rows from each lookup table per tile (one partition of the join grid).
KEYS_PER_TILE = 1_000_000


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may have skewed keys, to ``lookup`` on columns of the same name.

    No broadcast is forced: Spark broadcasts ``lookup`` if it is small enough, and otherwise adaptive
    query execution (AQE) splits skewed partitions across tasks. AQE only does so when the join has
    its own shuffle on both sides and no downstream operator relies on its partitioning, which rules
    out the common case of a join adjacent to an aggregation on the same key. A null-safe comparison
    partitions on expressions that no other operator shares, so skew handling always applies.
    Null keys still never match. ``how`` is inner, left, left_semi or left_anti.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    aliases = {key: f"_lookup_{key}" for key in join_keys}
    non_null_lookup = lookup.filter(
        " AND ".join(f"`{key}` IS NOT NULL" for key in join_keys)
    )
    join_condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return df.join(
        non_null_lookup.withColumnsRenamed(aliases), join_condition, how
    ).drop(*aliases.values())


def join_pair_lookups(
    pairs: DataFrame,
    pair_count: int,
    left_lookup: DataFrame,
    right_lookup: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Join approximately ``pair_count`` pairs to two lookup tables, each on its first column.

    Sequential joins would sort the pairs twice, the second time with the left lookup's columns.
    Instead, the pairs are shuffled once, unsorted, into a grid of tiles, and each lookup is
    replicated along one axis. Falls back to sequential joins unless the pairs outnumber the
    replicated rows. ``how`` is inner or left.
    """
    (left_key, *_), (right_key, *_) = left_lookup.columns, right_lookup.columns
    min_grid_dim = math.ceil(
        math.sqrt(pairs.sparkSession.sparkContext.defaultParallelism)
    )
    left_count = left_lookup.count()
    right_count = right_lookup.count()
    height, width = (
        max(min_grid_dim, math.ceil(count / KEYS_PER_TILE))
        for count in (left_count, right_count)
    )
    if left_count * width + right_count * height >= pair_count:
        return join_lookup(
            join_lookup(pairs, left_lookup, left_key, how), right_lookup, right_key, how
        )

    def partition_by_tile(df: DataFrame, tile_id: Column) -> DataFrame:
        return df.withColumn("_tile", tile_id).repartitionById(
            height * width, F.col("_tile")
        )

    # Cast to string so that equal keys hash identically regardless of integer type.
    row_offset = width * hash_bucket(height, F.col(left_key).cast("string"))
    column_index = hash_bucket(width, F.col(right_key).cast("string"))
    row_tiles = F.sequence(row_offset, row_offset + width - 1)
    column_tiles = F.sequence(
        column_index, column_index + width * (height - 1), F.lit(width)
    )
    return (
        partition_by_tile(pairs, row_offset + column_index)
        .join(
            partition_by_tile(left_lookup, F.explode(row_tiles)).hint("shuffle_hash"),
            ["_tile", left_key],
            how,
        )
        .join(
            partition_by_tile(right_lookup, F.explode(column_tiles)).hint(
                "shuffle_hash"
            ),
            ["_tile", right_key],
            how,
        )
        .select(*pairs.columns, *left_lookup.columns[1:], *right_lookup.columns[1:])
    )


def translate(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace values in ``column`` using an old-to-new ``mapping``, dropping unmatched rows."""
    joined = join_lookup(df, mapping.toDF(column, "_translated"), column)
    return joined.withColumn(column, F.col("_translated")).drop("_translated")

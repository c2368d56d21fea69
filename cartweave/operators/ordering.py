"""Ranking, row numbering and running aggregates that avoid sorting a hot key in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartweave.operators.sharding import MAX_TASKS, estimate_task_count
from cartweave.workspace import materialize

Order = Sequence[Column | str]

# ``monotonically_increasing_id`` stores the partition ID above a 33-bit row number.
_ROW_BITS = 33


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, k: int
) -> DataFrame:
    """Return each group's first ``k`` rows by ``order``, with a 1-based ``rank``.

    For ``k`` up to 1,000, Spark limits each group to ``k`` rows per task before the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def top_k_overall(df: DataFrame, order: Order, k: int) -> DataFrame:
    """Return the first ``k`` rows by ``order``, with a 1-based ``rank``."""
    top_rows = df.orderBy(*order).limit(k)
    return top_rows.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def collect_ranked_list(value: Column | str) -> Column:
    """Aggregate values into an array sorted by ``rank``, for groups already limited to their top rows."""
    entry = F.named_struct(F.lit("rank"), F.col("rank"), F.lit("value"), value)
    return F.sort_array(F.collect_list(entry)).getField("value")


def add_row_numbers(df: DataFrame, key: str, name: str, start: int = 0) -> DataFrame:
    """Number rows consecutively from ``start``, ordered by the unique column ``key``.

    Each range partition is numbered independently and offset by the sizes of the preceding
    partitions. The partitions are materialized first, because their bounds come from sampling.
    """
    partitioned = materialize(
        df.repartitionByRange(key)
        .sortWithinPartitions(key)
        .withColumn("_position", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_position", _ROW_BITS).cast("int")
    partition_sizes = dict(partitioned.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=start,
    )
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})"
    )[partition_id]
    row_index = F.col("_position").bitwiseAND(2**_ROW_BITS - 1)
    return partitioned.withColumn(name, partition_offset + row_index).drop("_position")


def range_bucket_id(df: DataFrame, column: str) -> Column:
    """Return a range bucket ID for a numeric column, with each bucket sized for about one task.

    The bounds are quantiles of the data, so sparse or clustered values are supported.
    """
    num_buckets = min(estimate_task_count(df.sparkSession, df.count()), MAX_TASKS)
    probabilities = [i / num_buckets for i in range(1, num_buckets)]
    bounds = F.lit(df.approxQuantile(column, probabilities, 0.1 / num_buckets)).cast(
        "array<double>"
    )

    def advance_binary_search(index: Column, step: Column) -> Column:
        return index + F.when(
            F.col(column) >= F.get(bounds, index + step - 1), step
        ).otherwise(0)

    steps = F.lit([1 << bit for bit in reversed(range(num_buckets.bit_length()))])
    return F.aggregate(steps, F.lit(0), advance_binary_search)


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    chunk: Column,
    value: Column,
    name: str,
) -> DataFrame:
    """Add column ``name`` with the maximum non-null ``value`` over preceding rows of the same key.

    ``chunk`` splits a key's rows into ranges of bounded size and must be non-decreasing in
    ``order``. Each chunk is scanned by its own task; only one summary row per chunk goes through
    the window that spans the whole key.
    """
    chunked = df.withColumn("_chunk", chunk)
    preceding_frame = (Window.unboundedPreceding, -1)
    within_chunk_window = (
        Window.partitionBy(*keys, "_chunk")
        .orderBy(*order)
        .rowsBetween(*preceding_frame)
    )
    cross_chunk_window = (
        Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(*preceding_frame)
    )
    preceding_chunk_max = (
        chunked.groupBy(*keys, "_chunk")
        .agg(F.max(value).alias("_greatest"))
        .select(
            *keys,
            "_chunk",
            F.max("_greatest").over(cross_chunk_window).alias("_carried"),
        )
        .filter(F.isnotnull("_carried"))
    )
    return (
        chunked.withColumn(name, F.max(value).over(within_chunk_window))
        .join(preceding_chunk_max, [*keys, "_chunk"], "left")
        .withColumn(name, F.greatest(name, "_carried"))
        .select(*df.columns, name)
    )

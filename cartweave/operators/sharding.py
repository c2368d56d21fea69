"""Partition and cache a large table by key for repeated joins or aggregations."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartweave.functions.numbers import ceil_div, hash_bucket
from cartweave.workspace import materialize

# Rows per task: enough to justify the scheduling overhead, but few enough to sort in memory.
MIN_TASK_ROWS = 20_000
MAX_TASK_ROWS = 4_000_000
# High-cardinality aggregations need several times their input size for hash tables.
GROUPED_TASK_ROWS = 1_000_000
# Maximum task count for stages that stream rows rather than buffer them in memory.
MAX_TASKS = 100_000


def estimate_task_count(spark: SparkSession, rows: int, at_least: int = 2) -> int:
    """Estimate the number of tasks needed to process ``rows`` rows."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(rows / MIN_TASK_ROWS)
    )
    return max(at_least, parallelism, math.ceil(rows / MAX_TASK_ROWS))


def estimate_aggregation_tasks(spark: SparkSession, rows: float) -> int:
    """Estimate the number of tasks for a high-cardinality aggregation of ``rows`` rows."""
    return estimate_task_count(
        spark, math.ceil(rows), at_least=max(2, math.ceil(rows / GROUPED_TASK_ROWS))
    )


@dataclass(frozen=True)
class ShardedTable:
    """``rows`` partitioned and sorted by ``key``, with each hot key salted across several shards.

    ``hot_keys (key, shards)`` lists the keys with more than a quarter of a partition's rows. It
    has fewer than four rows per partition, so it is safe to broadcast.
    """

    rows: DataFrame
    key: str
    partitions: int
    hot_keys: DataFrame | None

    def join(self, state: DataFrame) -> DataFrame:
        """Join ``state`` on the key, shuffling only ``state``."""
        if self.hot_keys is not None:
            shard_ids = F.sequence(F.lit(0), F.coalesce("shards", F.lit(1)) - 1)
            state = state.join(F.broadcast(self.hot_keys), self.key, "left").select(
                *state.columns, F.explode(shard_ids).alias("shard")
            )
        return self.rows.join(state.hint("merge"), self.layout).drop("shard")

    @property
    def layout(self) -> list[str]:
        """The partitioning columns."""
        return [self.key] if self.hot_keys is None else [self.key, "shard"]


@contextmanager
def sharded_by(rows: DataFrame, key: str) -> Iterator[ShardedTable]:
    """Cache ``rows`` partitioned by ``key`` within the context. Scans them up to three times."""
    table = split_hot_keys(rows, key)
    partitioned = table.rows.repartition(table.partitions, *table.layout)
    with cached(partitioned.sortWithinPartitions(*table.layout)) as cached_rows:
        yield replace(table, rows=cached_rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly persist ``rows``, preserving their partitioning, and unpersist on exit."""
    rows.persist()
    try:
        # Spark uses a cached table's partitioning only after the cache has been materialized.
        rows.write.format("noop").mode("append").save()
        yield rows
    finally:
        rows.unpersist()


def split_hot_keys(
    rows: DataFrame, key: str, rows_per_task: int = MAX_TASK_ROWS
) -> ShardedTable:
    """Choose the partition count and salt any hot keys, without repartitioning ``rows`` yet."""
    key_counts = rows.groupBy(key).count()
    total_rows, max_key_rows = (
        value or 0 for value in key_counts.agg(F.sum("count"), F.max("count")).first()
    )
    partitions = max(
        estimate_task_count(rows.sparkSession, total_rows),
        math.ceil(total_rows / rows_per_task),
    )
    shard_size = max(math.ceil(total_rows / partitions / 4), MIN_TASK_ROWS)

    hot_keys = None
    if max_key_rows > shard_size:
        shard_count = ceil_div(F.col("count"), shard_size).alias("shards")
        hot_keys = materialize(key_counts.select(key, shard_count).filter("shards > 1"))
        # Salt by row id so duplicates are spread too. The id is stable only once materialized.
        salted = materialize(rows.withColumn("salt", F.monotonically_increasing_id()))
        shard_id = hash_bucket(F.coalesce("shards", F.lit(1)), "salt").alias("shard")
        rows = salted.join(F.broadcast(hot_keys), key, "left").select(
            *rows.columns, shard_id
        )
    return ShardedTable(rows, key, partitions, hot_keys)

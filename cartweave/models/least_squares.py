"""Least-squares solvers for what MLlib's ALS lacks: warm starts and solving a subset of factors.

Ratings are partitioned into blocks once and cached; each step shuffles every factor vector to the
blocks that reference it. The normal equations are additive, so a hot key can span many blocks.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartweave.functions import kernels
from cartweave.functions.kernels import (
    Batches,
    from_matrix,
    sum_consecutive_by_key,
    to_matrix,
    unpack_symmetric,
)
from cartweave.functions.numbers import hash_bucket, seeded_uniform
from cartweave.models.factors import FactorModel
from cartweave.models.settings import DEFAULT_SETTINGS, AlsSettings
from cartweave.operators.joins import join_lookup
from cartweave.operators.ratings import USER_ITEM_KEYS
from cartweave.operators.sharding import cached, split_hot_keys
from cartweave.workspace import delete_materialized, materialize

# Target ratings per block. A task holds the ratings, their factor vectors and the per-key sums.
BLOCK_RATINGS = 1_000_000

_RATINGS_PER_BATCH = 10_000


@dataclass(frozen=True)
class RatingBlocks:
    """Cached ``rows (block, key, other, rating)`` and routing table ``routes (other, route)``."""

    key: str
    count: int
    split_keys: list
    rows: DataFrame
    routes: DataFrame


@contextmanager
def rating_blocks(ratings: DataFrame, key: str) -> Iterator[RatingBlocks]:
    """Partition ratings for solving the ``key`` factors, and cache them until the context exits."""
    (other_key,), sharded = set(USER_ITEM_KEYS) - {key}, split_hot_keys(
        ratings, key, BLOCK_RATINGS
    )
    rows = sharded.rows.select(
        hash_bucket(sharded.partitions, *sharded.layout).alias("block"),
        F.col(key).alias("key"),
        F.col(other_key).alias("other"),
        F.col("rating").cast("double"),
    )
    partitioned = rows.repartitionById(sharded.partitions, F.col("block"))
    routes = rows.select("other", F.col("block").alias("route")).distinct()
    split_keys = (
        []
        if sharded.hot_keys is None
        else [row[key] for row in sharded.hot_keys.collect()]
    )
    with (
        cached(partitioned.sortWithinPartitions("block", "key")) as cached_rows,
        cached(routes.repartition(sharded.partitions, "other")) as cached_routes,
    ):
        yield RatingBlocks(
            key, sharded.partitions, split_keys, cached_rows, cached_routes
        )


def fold_in(
    ratings: DataFrame, items: DataFrame, settings: AlsSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Solve user factors with item factors fixed; return ``(user_id, rating_count, features)``."""
    with rating_blocks(ratings, "user_id") as user_blocks:
        return materialize(solve_factors(user_blocks, items, settings))


def train_als(
    ratings: DataFrame, users: DataFrame, settings: AlsSettings = DEFAULT_SETTINGS
) -> FactorModel:
    """Warm-start ALS from the given user factors, solving items then users in each iteration."""
    previous_factors = ()
    with (
        rating_blocks(ratings, "user_id") as user_blocks,
        rating_blocks(ratings, "item_id") as item_blocks,
    ):
        for _ in range(settings.iterations):
            items = _solve_and_materialize(item_blocks, users, settings)
            users = _solve_and_materialize(user_blocks, items, settings)
            delete_materialized(*previous_factors)
            previous_factors = users, items
    return FactorModel(users, items)


def update_incrementally(
    model: FactorModel,
    ratings: DataFrame,
    new_ratings: DataFrame,
    settings: AlsSettings = DEFAULT_SETTINGS,
    iterations: int = 2,
) -> FactorModel:
    """Re-solve the factors of the users and items in ``new_ratings`` using all their ``ratings``.

    The ratings are scanned once. Each iteration reads only the affected factors and those that
    share a rating with them; the rest of the model is unioned into the result without being copied.
    """
    affected_ids = {key: new_ratings.select(key).distinct() for key in USER_ITEM_KEYS}
    for key in USER_ITEM_KEYS:
        flags = affected_ids[key].withColumn(f"new_{key}", F.lit(True))
        ratings = join_lookup(ratings, flags, key, "left")
    affected_ratings = materialize(ratings.where("new_user_id OR new_item_id"))
    unchanged, fixed_factors = {}, {}
    for key, factors in zip(USER_ITEM_KEYS, (model.users, model.items)):
        unchanged[key] = factors.join(affected_ids[key], key, "left_anti")
        referenced = unchanged[key].join(
            affected_ratings.select(key).distinct(), key, "left_semi"
        )
        fixed_factors[key] = materialize(referenced)

    new_items = affected_ids["item_id"].join(model.items, "item_id", "left_anti")
    items = model.items.join(affected_ids["item_id"], "item_id", "left_semi")
    items = items.union(init_factors(new_items, settings))
    with (
        rating_blocks(affected_ratings.where("new_user_id"), "user_id") as user_blocks,
        rating_blocks(affected_ratings.where("new_item_id"), "item_id") as item_blocks,
    ):
        for _ in range(iterations):
            users = _solve_and_materialize(
                user_blocks, items.union(fixed_factors["item_id"]), settings
            )
            items = _solve_and_materialize(
                item_blocks, users.union(fixed_factors["user_id"]), settings
            )
    return FactorModel(
        unchanged["user_id"].union(users), unchanged["item_id"].union(items)
    )


def init_factors(ids: DataFrame, settings: AlsSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Add small positive random ``features`` to ``ids``, deterministic for each seed and id."""
    components = (
        seeded_uniform(settings.seed, *ids.columns, F.lit(i))
        for i in range(settings.rank)
    )
    return ids.withColumn("features", F.array(*components))


def solve_factors(
    blocks: RatingBlocks, fixed_factors: DataFrame, settings: AlsSettings
) -> DataFrame:
    """Solve the factor vector of each key in ``blocks``, with the other side's factors fixed."""
    # The closures below are serialized to the executors, so capture plain values, not the settings.
    rank, penalty = settings.rank, settings.penalty
    implicit = settings.implicit
    alpha = settings.alpha
    global_gram = (
        kernels.gram_matrix(fixed_factors, "features", rank) if implicit else 0
    )

    def compute_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
        factors = to_matrix(batch["features"])
        rating = np.asarray(batch["rating"])[:, None]
        weight, target = (
            (alpha * rating, 1 + alpha * rating) if implicit else (1, rating)
        )
        gram = [weight * factors[:, [i]] * factors[:, i:] for i in range(rank)]
        sums = np.hstack([np.ones_like(rating), target * factors, *gram])
        return pa.record_batch({"key": batch["key"], "sums": from_matrix(sums)})

    def solve_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        count, rhs, gram = np.split(to_matrix(batch["sums"]), [1, 1 + rank], axis=1)
        lhs = (
            unpack_symmetric(gram, rank)
            + global_gram
            + penalty * count[..., None] * np.eye(rank)
        )
        features = from_matrix(np.linalg.solve(lhs, rhs[..., None])[..., 0])
        counts = count[:, 0].astype(np.int64)
        return pa.record_batch(
            {"key": batch["key"], "rating_count": counts, "features": features}
        )

    key_ddl = f"key {blocks.rows.schema['key'].dataType.simpleString()}"
    schema = f"{key_ddl}, rating_count bigint, features array<double>"
    split_keys = blocks.split_keys
    block_schema = StructType.fromDDL(f"{schema}, sums array<double>")
    arrow_schema = to_arrow_schema(block_schema)

    def solve_unsplit_keys(summed: pa.RecordBatch) -> Iterator[pa.Table]:
        """Solve the keys contained entirely in this block, and emit partial sums for split keys."""
        is_split = pc.is_in(summed["key"], pa.array(split_keys, summed["key"].type))
        yield pa.table(summed.filter(is_split))
        if len(unsplit := summed.filter(pc.invert(is_split))):
            yield pa.table(solve_batch(unsplit))

    def solve_split_keys(batches: Batches) -> Batches:
        """Merge the partial sums of split keys and solve them; pass solved rows through."""
        partial_sums = []
        for batch in batches:
            yield batch.filter(batch["sums"].is_null()).drop_columns("sums")
            partial_sums.append(batch.select(["key", "sums"]).drop_null())
        if partial_sums := list(filter(len, partial_sums)):
            sorted_sums = pa.concat_batches(partial_sums).sort_by("key")
            solved_schema = batch.drop_columns("sums").schema
            yield from (
                solve_batch(summed).cast(solved_schema)
                for summed in sum_consecutive_by_key([sorted_sums])
            )

    def solve_block(ratings: pa.Table, factors: pa.Table) -> pa.Table:
        features = factors["features"].combine_chunks()
        indexed = ratings.append_column(
            "vector", pc.index_in(ratings["other"], factors["id"])
        )
        batches = filter(
            len, indexed.drop_null().sort_by("key").to_batches(_RATINGS_PER_BATCH)
        )
        joined = (
            batch.append_column("features", features.take(batch["vector"]))
            for batch in batches
        )
        results = [
            table
            for summed in sum_consecutive_by_key(map(compute_terms, joined))
            for table in solve_unsplit_keys(summed)
        ]
        tables = [arrow_schema.empty_table(), *filter(len, results)]
        return pa.concat_tables(tables, promote_options="default").cast(arrow_schema)

    routed = blocks.routes.join(fixed_factors.toDF("other", "features"), "other")
    routed = routed.withColumnRenamed("other", "id").repartitionById(
        blocks.count, F.col("route")
    )
    cogrouped = blocks.rows.groupBy("block").cogroup(routed.groupBy("route"))
    solved = cogrouped.applyInArrow(solve_block, block_schema)
    if split_keys:
        solved = solved.repartition(blocks.count, "key").mapInArrow(
            solve_split_keys, schema
        )
    return solved.drop("sums").withColumnRenamed("key", blocks.key)


def _solve_and_materialize(
    blocks: RatingBlocks, fixed_factors: DataFrame, settings: AlsSettings
) -> DataFrame:
    return materialize(
        solve_factors(blocks, fixed_factors, settings).drop("rating_count")
    )

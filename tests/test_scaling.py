"""Tests that shuffle volume, materialized data and task size stay small as input grows."""

import time
import tracemalloc
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cartweave import workspace
from cartweave.functions.kernels import from_matrix
from cartweave.graph import walks
from cartweave.models import least_squares
from cartweave.models.factors import FactorModel
from cartweave.models.settings import AlsSettings
from cartweave.operators import audiences, neighbors, ratings, sharding
from cartweave.sources.tables import create_local_dataframe
from cartweave.streaming.counts import TrendingJob
from cartweave.streaming.replay import replay_rows
from tests.support import assert_rows, get_shuffle_columns


def test_bulk_scoring_does_not_shuffle_vectors_with_pairs(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    vectors_df = spark.range(1, 100).selectExpr("id", "array(float(id), 1F)")
    model = FactorModel(
        vectors_df.toDF("user_id", "features"), vectors_df.toDF("item_id", "features")
    )
    rating_exprs = ("int(id div 100) AS user_id", "id % 100 AS item_id", "id AS rating")
    scored_df = model.score(spark.range(10_000).selectExpr(*rating_exprs), 10_000)
    expected = [
        (u, i, 100 * u + i, u == 0, i == 0, u * i + 1.0 if u * i else None)
        for u in range(100)
        for i in range(100)
    ]
    assert_rows(scored_df, expected)
    pair_shuffles = [
        columns for columns in get_shuffle_columns(scored_df) if "rating" in columns
    ]
    assert pair_shuffles == [["user_id", "item_id", "rating", "_tile"]]


def make_search_requests(vectors):
    count = len(vectors)
    search_params = {
        "depth": [10] * count,
        "floor": [-np.inf] * count,
        "reach": [1.0] * count,
    }
    return pa.table(
        {"query": range(count), "features": from_matrix(vectors)} | search_params
    )


def test_random_walk_prunes_converged_endpoints(spark, monkeypatch):
    links = [(f"from{n}", f"to{n}") for n in range(200)] + [("x", "y"), ("y", "x")]
    materialized_counts = []

    def materialize_spy(df):
        materialized_df = workspace.materialize(df)
        materialized_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(walks, "materialize", materialize_spy)
    links_df = create_local_dataframe(
        spark, links, "source_asin string, target_asin string"
    )
    result_df = walks.random_walk_end_probabilities(
        links_df, max_error=0.1, min_score=0.5
    )
    assert_rows(result_df, [(*link, 0.7) for link in links[:200]])
    assert sum(materialized_counts) < 1500


def count_rows_per_partition(df):
    return [count for _, count in df.groupBy(F.spark_partition_id()).count().collect()]


def test_path_counting_bounds_partition_size(spark, monkeypatch):
    monkeypatch.setattr(sharding, "GROUPED_TASK_ROWS", 500)
    owned_df = spark.range(2000).selectExpr(
        "if(id < 1000, 0, id) AS owner", "id AS via"
    )
    links_df = spark.range(20_000).selectExpr("id % 2000 AS via", "-1 - id AS target")
    partition_sizes = count_rows_per_partition(
        neighbors._count_unowned_paths(owned_df, links_df, 1)
    )
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 1500


def test_trending_batches_are_sized_by_window_count(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(sharding, "GROUPED_TASK_ROWS", 70)
    order_lines_df = spark.range(0, 100, 1, 1).selectExpr(
        "id AS purchase_id", "'A' AS asin", "timestamp_seconds(0) AS ordered_at"
    )
    job = TrendingJob(spark, tmp_path)
    monkeypatch.setattr(job, "apply_batch", Mock(wraps=job.apply_batch))
    assert_rows(
        replay_rows(job, order_lines_df).drop("window_start"), [(1, "A", 100)] * 7
    )
    assert job.apply_batch.call_count == 5


def test_prefix_filter_prunes_pairs_with_one_shared_customer(spark):
    rows = [
        (f"P{a}", f"C{min(a, b)}-{max(a, b)}")
        for a in range(30)
        for b in range(30)
        if a != b
    ]
    rows += [(asin, f"D{n}") for asin in "XY" for n in range(5)]
    audience_df = create_local_dataframe(
        spark, rows, "asin string, customer_code string"
    )
    assert_rows(
        audiences.prefix_filter_candidates(audience_df, 0.4, 5).distinct(),
        [(5, "X", 5, "Y")],
    )


def test_build_order_ratings_bounds_partition_size(spark, monkeypatch):
    monkeypatch.setattr(sharding, "GROUPED_TASK_ROWS", 500)
    orders_df = spark.range(5000).selectExpr("id AS o_orderkey", "id % 3 AS o_custkey")
    order_lines_df = spark.range(20_000).selectExpr(
        "id % 5000 AS l_orderkey", "id AS l_partkey"
    )
    partition_sizes = count_rows_per_partition(
        ratings.build_order_ratings(orders_df, order_lines_df)
    )
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 750


def test_pagerank_materializes_one_array_per_product(spark, monkeypatch):
    monkeypatch.setattr(walks, "materialize", Mock(wraps=walks.materialize))
    links_df = create_local_dataframe(
        spark, [("A", "B")], "source_asin string, target_asin string"
    )
    assert_rows(walks.pagerank(links_df), [("A", 2 / 2.85), ("B", 3.7 / 2.85)])
    (history_df,) = walks.materialize.call_args.args
    assert [name for name, dtype in history_df.dtypes if dtype.startswith("array")] == [
        "flows"
    ]


def test_fold_in_shuffles_normal_equations_only_for_split_keys(spark, monkeypatch):
    monkeypatch.setattr(sharding, "MIN_TASK_ROWS", 50)
    ratings_df = spark.range(400).selectExpr(
        "if(id < 200, 0, id) user_id", "id item_id", "1D rating"
    )
    items_df = spark.range(400).selectExpr("id AS item_id", "array(1D) AS features")
    original_map_in_arrow = type(ratings_df).mapInArrow
    shuffled_keys = []

    def map_in_arrow_spy(df, *args):
        shuffled_keys.extend(
            df.filter("sums IS NOT NULL").select("key").distinct().collect()
        )
        return original_map_in_arrow(df, *args)

    monkeypatch.setattr(type(ratings_df), "mapInArrow", map_in_arrow_spy)
    user_factors_df = least_squares.fold_in(ratings_df, items_df, AlsSettings(rank=1))
    assert_rows(
        user_factors_df,
        [(0, 200, [1 / 1.1]), *((n, 1, [1 / 1.1]) for n in range(200, 400))],
    )
    assert shuffled_keys == [(0,)]

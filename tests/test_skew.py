"""Tests that skew mitigation preserves results and distributes hot keys across tasks."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cartweave.operators import audiences, ordering, sharding
from cartweave.operators.joins import join_lookup
from cartweave.plans import catalog, purchases, ratings
from cartweave.workspace import materialize
from tests.odd_tables import START, write_tables
from tests.support import assert_matches_sql, assert_rows, parallel_map


@pytest.fixture(scope="module")
def skewed_dir(spark, tmp_path_factory):
    """Write tables with a few large, overlapping baskets and link lists among many small ones."""
    rng = random.Random(4)
    asins = [f"K{n}" for n in range(150)]
    sizes = [120, 90, 80, 60, 50, 40, *rng.choices([1, 2, 3, 4], k=250)]
    order_lines = [
        (
            order_id,
            f"C{order_id % 70}",
            asin,
            1,
            START.replace(month=12 if order_id % 5 == 4 else 1),
        )
        for order_id, size in enumerate(sizes)
        for asin in rng.sample(asins[:12] if size < 5 and order_id % 2 else asins, size)
    ]
    product_records = [
        (asin, "t", "g", rng.sample(asins, size)) for asin, size in zip(asins, sizes)
    ]
    product_records += [
        (asin, "t", "g", rng.sample(asins[:8], 2)) for asin in asins[::2]
    ]
    tables = {"purchases": order_lines, "product_records": product_records}
    tables_with_ids = {
        name: [(n, *row) for n, row in enumerate(rows)] for name, rows in tables.items()
    }
    return write_tables(tmp_path_factory.mktemp("skewed"), tables_with_ids)


def assert_queries_match_sql(spark, data_dir, sql_by_query):
    results = parallel_map(lambda query: query(spark, data_dir).toArrow(), sql_by_query)
    for result, sql in zip(results, sql_by_query.values()):
        assert len(result)
        assert_matches_sql(result, data_dir, sql)


def get_executed_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_two_hot_customer_keys_produce_no_candidate_pairs(spark):
    unique_customers_sql = "string(id), concat('b', id), concat('c', id)"
    audience_df = spark.range(4000).selectExpr(
        "string(id) AS asin",
        f"explode(array('first', 'second', {unique_customers_sql})) AS customer_code",
    )
    assert audiences.prefix_filter_candidates(audience_df, 0.4, 5).isEmpty()


def test_lookup_between_aggregations_uses_skew_join(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    joined_df = join_lookup(skewed_df, skewed_df.groupBy("key").count(), "key")
    assert "skew=true" in get_executed_plan(
        joined_df.groupBy("key").agg(F.expr("sum(id * count)"))
    )


def test_null_join_keys_do_not_match(spark):
    df = spark.createDataFrame([(None,), ("",), ("a",)], "key string")
    lookup_df = spark.createDataFrame([(None, 1), ("", 2)], "key string, value int")
    assert_rows(
        join_lookup(df, lookup_df, "key", "left"), [(None, None), ("", 2), ("a", None)]
    )


def test_top_k_per_group_applies_partial_limit_before_shuffle(spark):
    df = spark.range(1000).selectExpr("id % 3 AS key", "id")
    assert ", 2, Partial" in get_executed_plan(
        ordering.top_k_per_group(df, ["key"], ["id"], 2)
    )


def test_row_numbers_are_contiguous_across_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered_df = ordering.add_row_numbers(
        spark.range(999).selectExpr("string(id) key"), "key", "n", -5
    )
    assert_rows(numbered_df, zip(sorted(map(str, range(999))), range(-5, 994)))


def test_range_buckets_are_balanced_for_sparse_and_dense_ids(spark, monkeypatch):
    monkeypatch.setattr(sharding, "MAX_TASK_ROWS", 1000)
    df = spark.range(10_000).selectExpr("if(id < 5000, id, shiftleft(id, 40)) AS id")
    bucket_counts_df = df.groupBy(
        ordering.range_bucket_id(df, "id").alias("range")
    ).count()
    assert [row["count"] for row in bucket_counts_df.collect()] == [
        pytest.approx(1000, abs=250)
    ] * 10


def test_link_changes_are_detected_across_chunk_boundaries(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(sharding, "MAX_TASK_ROWS", 32)
    assert_queries_match_sql(
        spark, data_dir, {catalog.link_changes: catalog.LINK_CHANGES_SQL}
    )

"""Tests that sampling, splits, sketches and clustering stay within their error bounds."""

import math

import numpy as np
import pytest

from cartweave.models import geometry
from cartweave.operators import audiences, ratings, reports
from cartweave.plans import reports as report_queries
from cartweave.plans.ratings import train_test_split
from cartweave.sources.tables import SCHEMAS, read_saved_table, read_table
from tests.support import (
    assert_rows,
    parallel_map,
    collect_sorted_rows,
    collect_vectors,
)

FINITE_SCORES_SQL = "SELECT user_id, item_id, predicted_rating FROM rec_rows WHERE isfinite(predicted_rating)"


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_split_assignment_depends_only_on_pair_and_seed(spark, data_dir):
    pairs_df = read_table(spark, data_dir, "ratings").select(*ratings.USER_ITEM_KEYS)
    subset_df = pairs_df.filter("item_id % 3 = 0").repartition(5)
    assert set(collect_sorted_rows(ratings.with_split(subset_df))) < set(
        collect_sorted_rows(ratings.with_split(pairs_df))
    )
    assert collect_sorted_rows(
        ratings.with_split(pairs_df, seed=1)
    ) != collect_sorted_rows(ratings.with_split(pairs_df, seed=2))


def test_sampling_is_unbiased_for_duplicates_and_order_independent(spark):
    scores_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, -1, id) AS user_id", "0L AS item_id", "0.5D AS predicted_rating"
    )
    sample = collect_sorted_rows(reports.sample_scores(scores_df))
    assert 280 < sum(row[0] == -1 for row in sample) < 390
    assert_rows(reports.sample_scores(scores_df.repartition(7)), sample)


def test_pivot_averages_duplicates_and_fills_missing_with_zero(spark):
    scores = [(1, 10, 0.75), (2, 10, 1.0), (2, 13, 0.5), (2, 13, 0.25), (3, 14, None)]
    pivot_df = reports.pivot_scores(
        spark.createDataFrame(scores, [*ratings.USER_ITEM_KEYS, reports.SCORE])
    )
    assert pivot_df.columns == ["user_id", "10", "13"]
    assert_rows(pivot_df, [(1, 0.75, 0.0), (2, 1.0, 0.375)])


def test_large_audience_estimate_ignores_duplicates_and_row_order(spark):
    order_lines_df = spark.range(200_000).selectExpr(
        "'A' AS asin",
        "string(id % 70000) AS customer_code",
        "timestamp(id * 150) AS ordered_at",
    )

    def collect_estimates(df):
        sketches_df = audiences.quarterly_sketches(df)
        overall_df = audiences.estimate_distinct_buyers(sketches_df)
        return collect_sorted_rows(overall_df), collect_sorted_rows(
            audiences.estimate_buyers_by_quarter(sketches_df)
        )

    baseline = collect_estimates(order_lines_df.coalesce(1))
    assert baseline == collect_estimates(
        order_lines_df.union(order_lines_df).repartition(5)
    )
    assert baseline[0] == [("A", pytest.approx(70_000, rel=0.05))]


def test_clusters_are_compact_converged_and_deterministic(spark, data_dir, tmp_path):
    items_df = read_table(spark, data_dir, "item_factors")
    points = np.array(list(collect_vectors(items_df).values()))
    assignments = collect_sorted_rows(
        report_queries.product_clusters(spark, data_dir, tmp_path)
    )
    _, clusters, distances = map(np.array, zip(*assignments))

    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(10)]
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        distances, centroid_distances[np.arange(len(points)), clusters], atol=1e-9
    )
    assert np.mean(centroid_distances.argmin(axis=1) == clusters) >= 0.95
    assert (distances**2).sum() <= 0.5 * ((points - points.mean(axis=0)) ** 2).sum()
    expected_summary = zip(range(10), np.bincount(clusters), centroids.tolist())
    assert_rows(read_saved_table(spark, tmp_path, "clusters"), expected_summary)

    rerun_df = geometry.assign_clusters(items_df.repartition(3)).select(
        "item_id", "cluster"
    )
    assert_rows(rerun_df, [row[:2] for row in assignments])


def test_identical_vectors_get_same_cluster_and_coordinates(spark):
    items_df = spark.createDataFrame(
        [(n, [0.1] * 10) for n in range(3)], SCHEMAS["item_factors"]
    )
    operators = [geometry.assign_clusters, geometry.principal_coordinates]
    clusters_df, coordinates_df = parallel_map(
        lambda operator: operator(items_df), operators
    )
    assert clusters_df.select("cluster").distinct().count() == 1
    assert_rows(coordinates_df, [(n, 0.0, 0.0) for n in range(3)], tolerance=0)

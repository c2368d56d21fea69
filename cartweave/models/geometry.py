"""K-means clustering and two-dimensional PCA projection of a model's item vectors."""

import math

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartweave.functions import vectors
from cartweave.functions.kernels import gram_matrix
from cartweave.functions.numbers import DEFAULT_SEED
from cartweave.models.factors import vector_length
from cartweave.operators.joins import join_lookup
from cartweave.workspace import materialize

_ITEMS_PER_TASK = 200_000


def assign_clusters(
    items: DataFrame, k: int = 10, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add each item's k-means ``cluster``, from 0 to ``k - 1``."""
    count, has_distinct_vectors = items.agg(
        F.count("*"), F.min("features") != F.max("features")
    ).first()
    if not has_distinct_vectors:
        # MLlib's k-means fails unless it can find two distinct centroids.
        return items.withColumn("cluster", F.lit(0))
    # Initial centroids are sampled by row position, so partition and sort deterministically.
    repartitioned = items.repartition(
        max(4, math.ceil(count / _ITEMS_PER_TASK)), "item_id"
    )
    points = repartitioned.sortWithinPartitions("item_id").withColumn(
        "point", array_to_vector(F.col("features"))
    )
    model = KMeans(k=k, seed=seed, featuresCol="point", predictionCol="cluster").fit(
        points
    )
    return materialize(model.transform(points).drop("point"))


def cluster_means(assignments: DataFrame) -> DataFrame:
    """Compute each cluster's ``size`` and centroid (``mean``)."""
    centroid = vectors.aggregate_elementwise(
        "avg", "features", vector_length(assignments)
    )
    return assignments.groupBy("cluster").agg(
        F.count("*").alias("size"), centroid.alias("mean")
    )


def distances_to_means(assignments: DataFrame, centroids: DataFrame) -> DataFrame:
    """Return each item's ``cluster`` and its Euclidean ``distance`` to that cluster's centroid."""
    distance = F.sqrt(
        vectors.squared_distance("features", "mean", vector_length(assignments))
    )
    with_centroids = join_lookup(assignments, centroids, "cluster")
    return with_centroids.select("item_id", "cluster", distance.alias("distance"))


def principal_coordinates(items: DataFrame) -> DataFrame:
    """Project each item onto the first two principal components, as ``x`` and ``y``.

    Each component's largest-magnitude entry is made positive, so the projection does not change
    sign between runs.
    """
    rank = vector_length(items)
    count, mean = items.agg(
        F.count("*"), vectors.aggregate_elementwise("avg", "features", rank)
    ).first()
    if count == 0:
        return items.selectExpr("item_id", "0D AS x", "0D AS y")
    if rank < 2:
        raise ValueError("a map needs vectors of at least two components")
    centred = items.withColumn("mean", vectors.vector_literal(mean)).select(
        "item_id", vectors.subtract("features", "mean", rank).alias("centred")
    )
    components = np.linalg.eigh(gram_matrix(centred, "centred", rank)).eigenvectors.T[
        ::-1
    ]
    for col_name, component in zip("xy", components):
        max_abs_index = np.argmax(np.abs(component) > np.abs(component).max() - 1e-12)
        axis = vectors.vector_literal(component * np.sign(component[max_abs_index]))
        centred = centred.withColumn("axis", axis)
        centred = centred.withColumn(col_name, vectors.dot("centred", "axis", rank))
    return centred.select("item_id", "x", "y")

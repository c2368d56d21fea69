"""Predict item vectors for cold-start products from their title and product group."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartweave.functions import vectors
from cartweave.functions.text import missing_to_null
from cartweave.operators.joins import join_lookup
from cartweave.operators.ratings import TRAIN, filter_split, with_split
from cartweave.workspace import materialize

TEXT_COLUMNS = ("title", "product_group")
COLD_START_SPLIT = "cold"


@dataclass(frozen=True)
class ContentModel:
    """Models an item vector as ``mean`` plus the average offset of its title words and group.

    ``offsets (term, offset)`` is a DataFrame, so the vocabulary can be of any size.
    """

    mean: list[float]
    offsets: DataFrame

    @classmethod
    def fit(
        cls, products: DataFrame, rank: int, iterations: int = 3, shrinkage: float = 1.0
    ) -> "ContentModel":
        """Fit the model to ``(title, product_group, features)`` by backfitting.

        Each iteration updates a term's offset by the mean residual of its products. ``shrinkage``
        is a pseudo-count of products with zero residual, which prevents overfitting on rare words.
        """
        mean_vector = vectors.aggregate_elementwise("avg", "features", rank)
        count, mean = products.agg(F.count("*"), mean_vector).first()
        empty_offsets = products.sparkSession.createDataFrame(
            [], "term string, offset array<double>"
        )
        model = cls(mean if count else [0.0] * rank, empty_offsets.limit(0))
        for _ in range(iterations):
            residuals = model.predict(products).select(
                *TEXT_COLUMNS,
                vectors.subtract("features", "predicted", rank).alias("error")
            )
            updates = (
                _explode_terms(residuals)
                .groupBy("term")
                .agg(
                    vectors.vector_sum("error", rank).alias("errors"),
                    (F.count("*") + shrinkage).alias("weight"),
                )
                .select("term", vectors.divide("errors", "weight", rank))
            )
            offset = vectors.vector_sum("offset", rank).alias("offset")
            offsets = model.offsets.union(updates).groupBy("term").agg(offset)
            model = cls(model.mean, materialize(offsets))
        return model

    def predict(self, products: DataFrame) -> DataFrame:
        """Add the ``predicted`` vector, computed once per distinct text so duplicates match."""
        rank = len(self.mean)
        term_offsets = join_lookup(
            _explode_terms(products.select(*TEXT_COLUMNS).distinct()),
            self.offsets,
            "term",
        )
        mean_offset = vectors.vector_sum("offset", rank, weight="term_weight").alias(
            "shift"
        )
        with_offsets = join_lookup(
            products,
            term_offsets.groupBy(*TEXT_COLUMNS).agg(mean_offset),
            TEXT_COLUMNS,
            "left",
        ).withColumns(
            {
                "mean": vectors.vector_literal(self.mean),
                "shift": F.coalesce("shift", vectors.vector_literal([0.0] * rank)),
            }
        )
        predicted = vectors.add("mean", "shift", rank).alias("predicted")
        return with_offsets.select(*products.columns, predicted)


def predict_catalog_vectors(
    catalog: DataFrame, item_vectors: DataFrame, rank: int
) -> DataFrame:
    """Predict ``(asin, split, features)`` for a catalog from ``item_vectors (asin, features)``.

    Of the products with a vector, 20% are held out as the ``test`` split to evaluate the
    predictions. Products without a vector are assigned to the ``cold`` split.
    """
    products = with_split(catalog.join(item_vectors, "asin", "left"), ["asin"])
    products = materialize(
        products.withColumn(
            "split", F.nvl2("features", "split", F.lit(COLD_START_SPLIT))
        )
    )
    predicted = ContentModel.fit(filter_split(products, TRAIN), rank).predict(products)
    features = F.col("predicted").cast("array<float>").alias("features")
    return materialize(predicted.select("asin", "split", features))


def _explode_terms(texts: DataFrame) -> DataFrame:
    title = F.coalesce(F.lower(missing_to_null("title")), F.lit(""))
    words = F.array_distinct(
        F.regexp_extract_all(title, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )
    terms = F.array_append(words, F.concat(F.lit("group:"), "product_group"))
    return texts.withColumn("terms", terms).select(
        *texts.columns,
        F.explode("terms").alias("term"),
        (1 / F.size("terms")).alias("term_weight")
    )

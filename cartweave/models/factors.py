"""A factor model stored as user and item vector tables. Pairs are scored by dot product."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartweave.concurrency import run_concurrently
from cartweave.functions.vectors import dot
from cartweave.models.settings import DEFAULT_SETTINGS
from cartweave.operators.joins import join_lookup, join_pair_lookups, translate
from cartweave.sources.tables import read_saved_table, write_table

USER_TABLE = "user_factors"
ITEM_TABLE = "item_factors"


def vector_length(vectors: DataFrame) -> int:
    """Return the dimension of the ``features`` column, or the default rank for an empty table."""
    row = vectors.select(F.size("features")).first()
    return row[0] if row else DEFAULT_SETTINGS.rank


@dataclass(frozen=True)
class FactorModel:
    """Factors ``users (user_id, features)`` and ``items (item_id, features)``; ids may be strings."""

    users: DataFrame
    items: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "FactorModel":
        """Load a model written to ``model_dir`` by :meth:`save`."""
        users = read_saved_table(spark, model_dir, USER_TABLE).select(
            "user_id", "features"
        )
        return cls(
            users,
            read_saved_table(spark, model_dir, ITEM_TABLE).select(
                "item_id", "features"
            ),
        )

    @classmethod
    def empty(cls, ratings: DataFrame) -> "FactorModel":
        """Create an empty model with the same id types as ``ratings``."""
        null_vector = F.lit(None).cast("array<float>").alias("features")
        return cls(
            *(
                ratings.select(id_col, null_vector).limit(0)
                for id_col in ("user_id", "item_id")
            )
        )

    def save(self, model_dir: str) -> "FactorModel":
        """Write both factor tables and return a model backed by the saved tables."""
        users, items = run_concurrently(
            self.users.sparkSession,
            lambda: write_table(self.users, model_dir, USER_TABLE),
            lambda: write_table(self.items, model_dir, ITEM_TABLE),
        )
        return FactorModel(users, items)

    @cached_property
    def rank(self) -> int:
        """The number of latent factors."""
        return vector_length(self.items)

    def score(self, pairs: DataFrame, pair_count: int | None = None) -> DataFrame:
        """Add ``cold_user``, ``cold_item`` and ``prediction``, which is null for cold-start pairs.

        Pass ``pair_count`` to score large inputs without shuffling a vector with every pair.
        """
        users = self.users.toDF("user_id", "user_vector")
        items = self.items.toDF("item_id", "item_vector")
        if pair_count is None:
            joined = join_lookup(
                join_lookup(pairs, users, "user_id", "left"), items, "item_id", "left"
            )
        else:
            joined = join_pair_lookups(pairs, pair_count, users, items, "left")
        return joined.select(
            *pairs.columns,
            F.isnull("user_vector").alias("cold_user"),
            F.isnull("item_vector").alias("cold_item"),
            dot("user_vector", "item_vector", self.rank).alias("prediction"),
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``prediction``, dropping the pairs that the model cannot score."""
        scored = self.score(pairs).filter("NOT cold_user AND NOT cold_item")
        return scored.select(*pairs.columns, "prediction")

    def translated(self, id_mapping: DataFrame) -> "FactorModel":
        """Return the model with its ids remapped using a two-column table of old and new ids."""
        users = translate(self.users, "user_id", id_mapping)
        return FactorModel(users, translate(self.items, "item_id", id_mapping))

    def in_single_precision(self) -> "FactorModel":
        """Return the model with its vectors cast to ``float``, the precision used for serving."""
        float_features = F.col("features").cast("array<float>")
        users = self.users.withColumn("features", float_features)
        return FactorModel(users, self.items.withColumn("features", float_features))

    def vectors(self) -> DataFrame:
        """Return the union of the user and item factors as ``(side, id, features)``."""
        users = self.users.selectExpr("'user' AS side", "user_id AS id", "features")
        return users.union(self.items.selectExpr("'item'", "item_id", "features"))

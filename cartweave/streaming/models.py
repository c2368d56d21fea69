"""Streaming jobs that monitor and refresh a factor model from ``ratings``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartweave.models import als, evaluation, least_squares
from cartweave.models.factors import FactorModel
from cartweave.models.settings import DEFAULT_SETTINGS, AlsSettings
from cartweave.operators.ratings import filter_valid_ratings
from cartweave.sources import filesystem
from cartweave.sources.versioned_table import sum_by
from cartweave.streaming.base import StreamJob


class DailyErrorJob(StreamJob):
    """Tracks a fixed model's error per UTC day and the fraction of ratings it cannot score."""

    def __init__(self, spark: SparkSession, folder: str, model: FactorModel):
        super().__init__(spark, folder)
        self.model = model
        self.days = self._table(
            "daily_error",
            "rating_day date, rated_rows bigint, scored_rows bigint, squared_errors double",
            sum_by("rating_day"),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_valid_ratings(stream, "rated_at").filter(F.isnotnull("rated_at"))

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.days.commit(evaluation.daily_error_sums(self.model.score(batch)), batch_id)

    def result(self) -> DataFrame:
        return evaluation.daily_error(self.days.read())


class ModelRefreshJob(StreamJob):
    """Publishes one model version per batch, containing both user and item factors.

    The first non-empty batch trains a model from scratch. Each later batch re-solves the factors
    of only its own users and items, using their full rating history.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: AlsSettings = DEFAULT_SETTINGS
    ):
        super().__init__(spark, folder)
        self.settings = settings
        self.ratings = self._table(
            "ratings", "user_id bigint, item_id bigint, rating double"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_valid_ratings(stream)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        def train_and_save(folder: str) -> None:
            history = self.ratings.read(before=batch_id + 1)
            model = self.latest_model()
            if model is None or model.items.isEmpty():
                model = als.fit(history, self.settings)
            else:
                model = least_squares.update_incrementally(
                    model, history, batch, self.settings
                )
            model.in_single_precision().save(folder)

        self.ratings.commit(batch, batch_id)
        filesystem.write_once(
            self.spark, f"{self.folder}/models/{batch_id:010d}", train_and_save
        )

    def latest_model(self) -> FactorModel | None:
        """Load the latest fully written model version, or return None if there is none."""
        for version in reversed(
            filesystem.list_names(self.spark, f"{self.folder}/models")
        ):
            folder = f"{self.folder}/models/{version}"
            if filesystem.is_complete(self.spark, folder):
                return FactorModel.load(self.spark, folder)
        return None

    def result(self) -> DataFrame:
        model = self.latest_model() or FactorModel.empty(self.ratings.read())
        return model.vectors()

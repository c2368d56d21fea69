"""Prediction error metrics, including counts of the rows that a model could not score."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartweave.functions.numbers import floor_power_of_two
from cartweave.functions.times import utc_day
from cartweave.models import als
from cartweave.models.factors import FactorModel
from cartweave.models.settings import DEFAULT_SETTINGS, AlsSettings
from cartweave.operators.ratings import TEST, TRAIN, filter_split
from cartweave.sources.tables import write_table

logger = logging.getLogger(__name__)


def squared_error() -> Column:
    """Return a row's squared error, or null if it has no prediction."""
    return F.pow(F.col("rating") - F.col("prediction"), 2)


def error_summary(scored: DataFrame) -> DataFrame:
    """Summarise ``FactorModel.score`` output in one row: counts, RMSE and mean-baseline RMSE."""
    return scored.agg(
        F.count("*").alias("rated_rows"),
        F.count_if("cold_user").alias("cold_user_rows"),
        F.count_if("cold_item").alias("cold_item_rows"),
        F.count("prediction").alias("scored_rows"),
        F.sqrt(F.avg(squared_error())).alias("rmse"),
        F.stddev_pop(F.when(F.isnotnull("prediction"), F.col("rating"))).alias(
            "baseline_rmse"
        ),
    )


def error_by_popularity(scored: DataFrame) -> DataFrame:
    """Compute error metrics per item popularity ``band``: 1, 2-3, 4-7 ratings, and so on."""
    item_stats = scored.groupBy("item_id").agg(
        *_error_sums(),
        F.sum(F.when(F.isnotnull("prediction"), F.col("rating"))).alias("ratings"),
        F.sum("prediction").alias("predictions"),
    )

    def average_over_scored(col_name: str) -> Column:
        return F.try_divide(F.sum(col_name), F.sum("scored_rows"))

    return item_stats.groupBy(floor_power_of_two("rated_rows").alias("band")).agg(
        F.count("*").alias("item_count"),
        F.sum("rated_rows").alias("rated_rows"),
        F.sum("scored_rows").alias("scored_rows"),
        average_over_scored("ratings").alias("mean_rating"),
        average_over_scored("predictions").alias("mean_prediction"),
        F.sqrt(average_over_scored("squared_errors")).alias("rmse"),
    )


def daily_error_sums(scored: DataFrame) -> DataFrame:
    """Compute error sums per UTC day of ``rated_at``. They are additive across batches."""
    return scored.groupBy(utc_day("rated_at").alias("rating_day")).agg(*_error_sums())


def daily_error(daily_sums: DataFrame) -> DataFrame:
    """Compute the daily RMSE and fraction of unscored rows from one row of sums per day."""
    return daily_sums.selectExpr(
        "rating_day",
        "rated_rows",
        "scored_rows",
        "(rated_rows - scored_rows) / rated_rows AS cold_share",
        "sqrt(try_divide(squared_errors, scored_rows)) AS rmse",
    )


def _error_sums() -> list[Column]:
    return [
        F.count("*").alias("rated_rows"),
        F.count("prediction").alias("scored_rows"),
        F.sum(squared_error()).alias("squared_errors"),
    ]


@dataclass(frozen=True)
class Evaluation:
    """A model fitted on the training split of the ratings, with its metrics on the test split."""

    ratings: DataFrame
    model: FactorModel
    test_rows: int
    scored_rows: int
    rmse: float | None

    def predictions(self) -> DataFrame:
        """Return every rating in both splits, with its ``prediction`` and the held-out ``rmse``."""
        rmse = F.lit(self.rmse).cast("double").alias("rmse")
        scored = self.model.score(self.ratings, self.ratings.count())
        return scored.select(*self.ratings.columns, "prediction", rmse)


def train_and_evaluate(
    ratings: DataFrame, model_dir: str, settings: AlsSettings = DEFAULT_SETTINGS
) -> Evaluation:
    """Fit and test on ratings with a ``split`` column; save the model and its ``test_error``."""
    model = als.fit(filter_split(ratings, TRAIN), settings).save(model_dir)
    test_ratings = filter_split(ratings, TEST)
    summary = error_summary(model.score(test_ratings, test_ratings.count()))
    summary = summary.withColumn("dropped_rows", F.expr("rated_rows - scored_rows"))
    metrics = write_table(summary, model_dir, "test_error").first()
    logger.info(
        "held-out RMSE %s over %d rows; %d rows dropped for a user or item not in training",
        metrics.rmse,
        metrics.scored_rows,
        metrics.dropped_rows,
    )
    return Evaluation(
        ratings, model, metrics.rated_rows, metrics.scored_rows, metrics.rmse
    )

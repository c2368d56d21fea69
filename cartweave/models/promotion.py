"""Promote a retrained model only if it outperforms the serving model.

A *registry* is a directory with one version per retraining run. Each version holds the new model
and a ``decision`` table with the path of the model to serve, and is marked complete last. Models
are never modified or moved, so even if a run is interrupted, the latest complete decision points
to a fully written model.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartweave.models import als
from cartweave.models.factors import FactorModel
from cartweave.models.settings import DEFAULT_SETTINGS, AlsSettings
from cartweave.operators.holdout import mark_held_out
from cartweave.operators.ratings import USER_ITEM_KEYS, filter_valid_ratings
from cartweave.sources import filesystem
from cartweave.sources.tables import read_saved_table, write_table

logger = logging.getLogger(__name__)

DECISION_TABLE = "decision"


def get_serving_model_path(
    spark: SparkSession, registry_dir: str, initial_model_path: str
) -> str:
    """Return the serving model's path, or ``initial_model_path`` if there is no decision yet."""
    version_path = filesystem.latest_version_path(spark, registry_dir)
    return (
        read_saved_table(spark, version_path, DECISION_TABLE).first().in_service
        if version_path
        else initial_model_path
    )


def retrain_and_promote(
    ratings: DataFrame,
    registry_dir: str,
    initial_model_path: str,
    settings: AlsSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Retrain with the last four weeks held out, and promote if the holdout RMSE improves.

    Ratings without a timestamp are used for training. Both RMSEs cover only the rows that both
    models score; on a tie, or if there are no such rows, the serving model is kept. Returns each
    holdout row with both predictions, both RMSEs and whether the new model was ``promoted``.
    """
    spark = ratings.sparkSession
    split_ratings = mark_held_out(
        filter_valid_ratings(ratings, "rated_at"), time="rated_at"
    )
    serving_path = get_serving_model_path(spark, registry_dir, initial_model_path)
    version_path = filesystem.next_version_path(spark, registry_dir)
    models = {
        "saved": FactorModel.load(spark, serving_path),
        "new": als.fit(split_ratings.filter("held_out IS NOT TRUE"), settings).save(
            version_path
        ),
    }
    holdout = split_ratings.filter("held_out").select(*USER_ITEM_KEYS, "rating")
    for name, model in models.items():
        holdout = model.score(holdout).selectExpr(
            *holdout.columns, f"prediction AS {name}_prediction"
        )
    holdout = write_table(holdout, version_path, "held_out")

    serving_url, new_url = (
        filesystem.qualify_path(spark, path) for path in (serving_path, version_path)
    )
    selected_url = F.when(F.col("promoted"), new_url).otherwise(serving_url)
    decision = _compare_model_errors(holdout).withColumn("in_service", selected_url)
    decision_row = write_table(decision, version_path, DECISION_TABLE).first()
    filesystem.mark_complete(spark, version_path)
    logger.info("contest in %s: %s", version_path, decision_row.asDict())
    return holdout.withColumns(
        {
            "saved_rmse": F.lit(decision_row.saved_rmse).cast("double"),
            "new_rmse": F.lit(decision_row.new_rmse).cast("double"),
            "promoted": F.lit(decision_row.promoted),
        }
    )


def _compare_model_errors(predictions: DataFrame) -> DataFrame:
    def rmse(name: str) -> Column:
        return F.expr(f"sqrt(avg(pow(rating - {name}_prediction, 2))) AS {name}_rmse")

    return (
        predictions.filter(
            "saved_prediction IS NOT NULL AND new_prediction IS NOT NULL"
        )
        .agg(F.count("*").alias("compared_rows"), rmse("saved"), rmse("new"))
        .withColumn("promoted", F.expr("(new_rmse < saved_rmse) IS TRUE"))
    )

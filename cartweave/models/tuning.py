"""Tune the ALS rank and regularization penalty by cross-validation."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from statistics import fmean
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cartweave.functions.numbers import hash_bucket
from cartweave.models import als
from cartweave.models.evaluation import error_summary
from cartweave.models.settings import DEFAULT_SETTINGS, AlsSettings
from cartweave.operators.ratings import USER_ITEM_KEYS
from cartweave.sources.tables import create_local_dataframe
from cartweave.workspace import materialize, releasing_shuffles

# Concurrent fits together saturate the cores, so each needs only a few ALS blocks.
TRIAL_BLOCKS = 3


class Trial(NamedTuple):
    """One grid point's result. ``rmse`` is the mean over folds with scored rows, else ``None``."""

    settings: AlsSettings
    rated_rows: int
    scored_rows: int
    rmse: float | None


def cross_validate(
    ratings: DataFrame,
    ranks: Sequence[int] = (5, 10),
    penalties: Sequence[float] = (0.01, 0.1, 1.0),
    folds: int = 3,
    base_settings: AlsSettings = DEFAULT_SETTINGS,
    parallel_fits: int = 4,
) -> list[Trial]:
    """Grid-search ranks and penalties on the same folds, assigned by user-item pair."""
    ratings_with_fold = materialize(
        ratings.withColumn(
            "fold", hash_bucket(folds, F.lit(base_settings.seed), *USER_ITEM_KEYS)
        )
    )
    grid = [
        replace(base_settings, rank=rank, penalty=penalty)
        for rank in ranks
        for penalty in penalties
    ]

    def evaluate_fold(settings: AlsSettings, fold: int) -> Row:
        model = als.fit(
            ratings_with_fold.filter(F.col("fold") != fold), settings, TRIAL_BLOCKS
        )
        return error_summary(
            model.score(ratings_with_fold.filter(F.col("fold") == fold))
        ).first()

    with releasing_shuffles(ratings.sparkSession), ThreadPoolExecutor(
        parallel_fits
    ) as pool:

        def submit(settings: AlsSettings, fold: int):
            evaluate_in_job_group = inheritable_thread_target(ratings.sparkSession)(
                evaluate_fold
            )
            return pool.submit(evaluate_in_job_group, settings, fold)

        futures = {
            settings: [submit(settings, fold) for fold in range(folds)]
            for settings in grid
        }
        return [
            _summarise_folds(
                settings, [future.result() for future in futures[settings]]
            )
            for settings in grid
        ]


def best_trial(trials: Sequence[Trial]) -> Trial | None:
    """Return the lowest-RMSE trial. Ties go to the simpler model: lower rank, then higher penalty."""
    return min(
        (trial for trial in trials if trial.rmse is not None),
        key=lambda trial: (trial.rmse, trial.settings.rank, -trial.settings.penalty),
        default=None,
    )


def trial_table(spark: SparkSession, trials: Sequence[Trial]) -> DataFrame:
    """Return the trials as a DataFrame, with the best one flagged ``is_best``."""
    best = best_trial(trials)
    rows = [
        (
            t.settings.rank,
            t.settings.penalty,
            t.rated_rows,
            t.scored_rows,
            t.rmse,
            t is best,
        )
        for t in trials
    ]
    return create_local_dataframe(
        spark,
        rows,
        "model_rank int, penalty double, rated_rows bigint, scored_rows bigint, "
        "cv_rmse double, is_best boolean",
    )


def _summarise_folds(settings: AlsSettings, fold_metrics: Sequence[Row]) -> Trial:
    errors = [fold.rmse for fold in fold_metrics if fold.scored_rows]
    return Trial(
        settings,
        rated_rows=sum(fold.rated_rows for fold in fold_metrics),
        scored_rows=sum(fold.scored_rows for fold in fold_metrics),
        rmse=fmean(errors) if errors else None,
    )

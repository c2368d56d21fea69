"""Tests that validate trained models against reference solutions and held-out data."""

from collections import defaultdict

import numpy as np
import pytest

from cartweave.models import tuning
from cartweave.models.factors import FactorModel
from cartweave.models.settings import AlsSettings
from cartweave.plans.dump import REVIEWS_SQL
from cartweave.plans.ratings import COPURCHASE_RATINGS_SQL
from cartweave.sources.tables import read_saved_table, read_table
from tests.support import (
    rms,
    collect_sorted_rows,
    run_sql,
    collect_vectors,
)


def read_finite_ratings(data_dir):
    sql = "SELECT user_id, item_id, rating FROM ratings WHERE isfinite(rating)"
    return collect_sorted_rows(run_sql(data_dir, sql))


def transpose_ratings(ratings):
    return [(item, user, rating) for user, item, rating in ratings]


def solve_reference_user_vectors(ratings, item_vectors, implicit=False):
    """Compute reference user vectors by minimising per-user loss with ``np.linalg.lstsq``."""
    ratings_by_user = defaultdict(list)
    for user, item, rating in ratings:
        if item in item_vectors:
            ratings_by_user[user].append((item, rating))
    user_vectors = {}
    for user, user_ratings in ratings_by_user.items():
        equations = [(item_vectors[item], rating, 1.0) for item, rating in user_ratings]
        if implicit:
            counts = dict(user_ratings)
            equations = [
                (v, item in counts, 1 + counts.get(item, 0))
                for item, v in item_vectors.items()
            ]
        equations += [
            (basis_vector, 0.0, 0.1 * len(user_ratings)) for basis_vector in np.eye(10)
        ]
        design_matrix, targets, weights = (
            np.array(values, dtype=float) for values in zip(*equations)
        )
        user_vectors[user] = np.linalg.lstsq(
            design_matrix * weights[:, None] ** 0.5, targets * weights**0.5
        )[0]
    return user_vectors


def assert_same_vectors(actual, expected, tolerance):
    assert actual.keys() == expected.keys()
    for key in expected:
        np.testing.assert_allclose(actual[key], expected[key], atol=tolerance)


def check_predictions(spark, predictions_df, model_dir):
    """Assert predictions match the saved model; return the training RMSE and pandas DataFrame."""
    predictions_pdf = predictions_df.toDF(
        "user", "item", *predictions_df.columns[2:]
    ).toPandas()
    model = FactorModel.load(spark, model_dir)
    user_vectors = collect_vectors(model.users)
    item_vectors = collect_vectors(model.items)
    train_pdf = predictions_pdf[predictions_pdf.split == "train"]
    test_pdf = predictions_pdf[predictions_pdf.split == "test"]
    assert (set(user_vectors), set(item_vectors)) == (
        set(train_pdf.user),
        set(train_pdf["item"]),
    )

    pairs = zip(predictions_pdf.user, predictions_pdf["item"])
    expected = [
        (
            user_vectors[u] @ item_vectors[i]
            if u in user_vectors and i in item_vectors
            else np.nan
        )
        for u, i in pairs
    ]
    np.testing.assert_allclose(predictions_pdf.prediction, expected, atol=1e-9)
    scored_pdf = test_pdf.dropna()
    np.testing.assert_allclose(
        predictions_pdf.rmse, rms(scored_pdf.rating - scored_pdf.prediction)
    )
    report = read_saved_table(spark, model_dir, "test_error").first()
    assert (report.scored_rows, report.dropped_rows) == (
        len(scored_pdf),
        len(test_pdf) - len(scored_pdf),
    )
    assert 0.17 < len(test_pdf) / len(predictions_pdf) < 0.23
    return rms(train_pdf.rating - train_pdf.prediction), predictions_pdf


def test_best_trial_prefers_simpler_model_on_tie():
    grid = [(10, 1.0, 0.5), (5, 0.1, 0.5), (5, 1.0, 0.5), (2, 1.0, None)]
    trials = [
        tuning.Trial(AlsSettings(rank=r, penalty=p), 1, 1, error)
        for r, p, error in grid
    ]
    assert tuning.best_trial(trials) is trials[2]

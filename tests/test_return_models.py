import math

import numpy as np
import pytest

from tests import brute_force as plain
from tests.support import (
    bar,
    append_parquet_file,
    read_rows,
    to_dicts,
    sample_dir,
    to_sorted_tuples,
)
from tickloom.models.convex import LOGISTIC_LOSS, huber_loss, minimise
from tickloom.models.scoring import load_scorer
from tickloom.plans import return_models
from tickloom.schemas import PRICES
from tickloom.sources.tables import BAR_HISTORY


def is_tradable(row):
    return (
        plain.is_complete(row)
        and min(row[name] for name in PRICES) > 0
        and row["volume"] >= 0
    )


def train_test_rows(data_dir):
    history = read_rows(BAR_HISTORY, data_dir)
    return plain.pooled_split(plain.labelled_by_symbol(history, is_tradable))


def features(rows):
    return np.array(
        [
            [
                1,
                1e4 * (row["close"] / row["open"] - 1),
                1e4 * (row["high"] - row["low"]) / row["close"],
                math.log(1 + row["volume"]),
            ]
            for row in rows
        ]
    )


def returns_in_bps(rows):
    return np.array([1e4 * (row["target"] / row["close"] - 1) for row in rows])


def test_classifier_maximises_likelihood(spark, data_dir):
    train, test = train_test_rows(data_dir)
    result = return_models.train_direction_classifier(spark, data_dir).first()

    def predict_proba(rows):
        return 1 / (1 + np.exp(-features(rows) @ result[:4]))

    def log_loss(rows):
        return -np.log(
            np.where(
                returns_in_bps(rows) > 0, predict_proba(rows), 1 - predict_proba(rows)
            )
        ).mean()

    gradient = (
        features(train).T
        @ (predict_proba(train) - (returns_in_bps(train) > 0))
        / len(train)
    )
    assert np.abs(gradient).max() < 1e-8
    assert result[4:] == pytest.approx(
        (len(train), len(test), log_loss(train), log_loss(test))
    )


def test_robust_model_minimises_huber_loss(spark, data_dir):
    train, test = train_test_rows(data_dir)
    result = return_models.train_robust_return_model(spark, data_dir).first()
    errors = features(train) @ result[:4] - returns_in_bps(train)
    loss = np.where(abs(errors) <= 20, errors**2 / 2, 20 * (abs(errors) - 10)).mean()
    test_mae = abs(features(test) @ result[:4] - returns_in_bps(test)).mean()
    assert np.abs(features(train).T @ errors.clip(-20, 20) / len(train)).max() < 1e-8
    assert result[4:] == pytest.approx((len(train), len(test), loss, test_mae))


def test_huber_fit_converges_when_every_row_starts_as_an_outlier(spark):
    df = spark.range(50).selectExpr(
        "double(id) AS x", "0D AS unused", "5000D + 70 * id AS label"
    )
    fit = minimise(df, ["x", "unused"], huber_loss(20.0))
    assert fit.converged
    assert fit.coefficients == pytest.approx((5000, 70, 0))


def test_logistic_fit_reports_non_convergence_on_separable_data(spark):
    separable_df = spark.range(20).selectExpr(
        "double(id) AS x", "double(id > 9) AS label"
    )
    fit = minimise(separable_df, ["x"], LOGISTIC_LOSS, max_passes=6)
    assert not fit.converged
    assert np.isfinite(fit.coefficients).all()


def test_forest_beats_zero_return_baseline_on_holdout(spark):
    data_dir = sample_dir("sf0.01")
    _, test = train_test_rows(data_dir)
    result = to_dicts(return_models.train_tree_return_model(spark, data_dir))
    actual = {row["bar_id"]: row["actual_bp"] for row in result}
    assert actual == pytest.approx(
        dict(zip([row["bar_id"] for row in test], returns_in_bps(test)))
    )
    squared_error = sum((row["predicted_bp"] - row["actual_bp"]) ** 2 for row in result)
    assert squared_error < 0.97 * (returns_in_bps(test) ** 2).sum()


@pytest.mark.parametrize("n_bars", [2, 4])
def test_forest_handles_minimal_training_data(spark, tmp_path, n_bars):
    history_path = append_parquet_file(
        tmp_path / "history", BAR_HISTORY, [bar(i, i) for i in range(n_bars)]
    )
    result = return_models.train_forest(spark, history_path, str(tmp_path / "model"))
    assert to_sorted_tuples(result, "actual_bp", "predicted_bp") == [(0.0, 0.0)]


def test_scorer_rejects_model_that_does_not_predict_close(spark, awkward_dir, tmp_path):
    return_models.train_robust_model(
        spark, BAR_HISTORY.path(awkward_dir), str(tmp_path)
    )
    with pytest.raises(ValueError, match="w_open"):
        load_scorer(spark, str(tmp_path))

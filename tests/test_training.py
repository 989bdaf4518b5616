import logging
import random

import pytest

from tests import brute_force as plain
from tests.support import (
    NAN,
    assert_same_rows,
    bar,
    append_parquet_file,
    make_df,
    model,
    read_rows,
    to_sorted_tuples,
)
from tickloom.models import moments
from tickloom.models.dataset import label, label_and_split
from tickloom.models.scoring import load_scorer
from tickloom.plans import backtests, training
from tickloom.schemas import DOUBLE, STRING, VALUE_FIELDS, schema
from tickloom.sources.outputs import resolve_current_path
from tickloom.sources.tables import BAR_HISTORY, SAVED_MODELS, Table
from tickloom.streaming.model_updates import stream_refit_model

FIT_TOLERANCE = 1e-7
LABELLED = Table("labelled", schema(symbol=STRING, **VALUE_FIELDS, target=DOUBLE))


def labelled(data_dir):
    return plain.labelled_by_symbol(read_rows(BAR_HISTORY, data_dir))


def symbol_splits(data_dir):
    return {symbol: plain.split(rows) for symbol, rows in labelled(data_dir).items()}


def fit_and_evaluate(train, test):
    fitted = plain.least_squares(train)
    return fitted | {
        "n_train": len(train),
        "n_test": len(test),
        "train_rmse": plain.rmse(fitted, train),
        "test_rmse": plain.rmse(fitted, test),
        "test_r2": plain.r_squared(fitted, test),
    }


def make_trending_bars(symbol, n_bars, step=1.0):
    return [
        bar(ord(symbol) * 1000 + i, i, 10 + step * i, symbol) for i in range(n_bars)
    ]


def test_labels_use_next_complete_bar_per_symbol_across_gaps(spark):
    history = [bar(1, 0, 10.0), bar(2, 1, 11.0), bar(3, 2, NAN), bar(4, 3 * 1440, 13.0)]
    labelled_df = label(make_df(spark, BAR_HISTORY, [*history, bar(5, 0.5, 99.0, "B")]))
    assert to_sorted_tuples(labelled_df, "close", "target") == [
        (10.0, 11.0),
        (11.0, 13.0),
    ]


def test_holdout_size_is_20_percent_rounded_up(spark):
    sizes = dict(zip("ABCDE", [1, 5, 6, 10, 11]))
    history = [
        row for symbol, n in sizes.items() for row in make_trending_bars(symbol, n + 1)
    ]
    test_df = label_and_split(make_df(spark, BAR_HISTORY, history)).filter(
        "subset = 'test'"
    )
    assert [n for _, n in to_sorted_tuples(test_df.groupBy("symbol").count())] == [
        1,
        1,
        2,
        2,
        3,
    ]


def test_pooled_model_matches_exact_least_squares(spark, data_dir):
    expected = fit_and_evaluate(*plain.pooled_split(labelled(data_dir)))
    assert_same_rows(
        training.train_next_close_model(spark, data_dir), [expected], FIT_TOLERANCE
    )


def test_symbol_models_match_exact_least_squares(spark, data_dir):
    expected = [
        {"symbol": symbol, **fit_and_evaluate(train, test)}
        for symbol, (train, test) in symbol_splits(data_dir).items()
        if len(train) >= 30
    ]
    for row in expected:
        del row["test_rmse"]
    assert_same_rows(
        training.train_models_by_symbol(spark, data_dir), expected, FIT_TOLERANCE
    )


def test_holdout_predictions_use_models_fitted_on_training_rows_only(spark, data_dir):
    expected = []
    for train, test in symbol_splits(data_dir).values():
        fitted = plain.least_squares(train) if len(train) >= 30 else None
        expected += [
            {name: row[name] for name in ("bar_id", "symbol", "ts", "close", "target")}
            | {"predicted_price": fitted and plain.predict(fitted, row)}
            for row in test
        ]
    assert_same_rows(
        training.predict_holdout_bars(spark, data_dir), expected, FIT_TOLERANCE
    )


def test_walk_forward_does_not_leak_test_day_targets(spark, data_dir):
    expected = []
    for symbol, rows in labelled(data_dir).items():
        for day in {row["ts"].date() for row in rows}:
            train = [row for row in rows if row["target_ts"].date() < day]
            test = [row for row in rows if row["ts"].date() == day]
            if len(train) >= 30:
                fold = {
                    "symbol": symbol,
                    "day": day,
                    "n_train": len(train),
                    "n_test": len(test),
                }
                rmse = plain.rmse(plain.least_squares(train), test)
                expected.append(
                    fold | {"rmse": rmse, "naive_rmse": plain.rmse(model(0), test)}
                )
    assert_same_rows(
        backtests.walk_forward_backtest(spark, data_dir), expected, FIT_TOLERANCE
    )


def test_ridge_grid_matches_separate_fits(spark, data_dir):
    expected = []
    for symbol, (train, test) in symbol_splits(data_dir).items():
        if len(train) < 30:
            continue
        fits = {
            exponent: plain.ridge(train, 10.0**exponent) for exponent in range(-5, 0)
        }
        errors = {
            exponent: plain.rmse(fitted, test) for exponent, fitted in fits.items()
        }
        best_exponent = min(
            e for e, error in errors.items() if error <= min(errors.values()) + 1e-9
        )
        expected += [
            {
                "symbol": symbol,
                "penalty_exponent": exponent,
                "train_rmse": plain.rmse(fitted, train),
                "test_rmse": errors[exponent],
                "is_best": exponent == best_exponent,
            }
            for exponent, fitted in fits.items()
        ]
    assert_same_rows(
        training.tune_ridge_penalty(spark, data_dir), expected, FIT_TOLERANCE
    )


def test_incremental_daily_refit_matches_batch_fit(spark, data_dir):
    rows = [row for series in labelled(data_dir).values() for row in series]
    fitted = plain.least_squares(rows)
    expected = fitted | {"n_train": len(rows), "train_rmse": plain.rmse(fitted, rows)}
    assert_same_rows(stream_refit_model(spark, data_dir), [expected], FIT_TOLERANCE)


def test_rank_deficient_fits_return_minimum_norm_weights(spark):
    rng = random.Random(5)
    cases = {
        "full rank": lambda row: {},
        "equal prices": lambda row: dict.fromkeys(
            ("open", "high", "low"), row["close"]
        ),
        "constant open": lambda row: {"open": 100.1},
        "constant close": lambda row: {"close": 100.1},
        "fixed range": lambda row: {"high": row["low"] + 0.25},
        "no wicks": lambda row: {
            "high": max(row["open"], row["close"]),
            "low": min(row["open"], row["close"]),
        },
        "no volume": lambda row: {"volume": 0},
        "volume follows close": lambda row: {"volume": int(row["close"] * 6400)},
        "exact fit": lambda row: {"target": 2 + row["open"] / 2 + row["close"] / 2},
    }
    groups = {
        f"{name}, {n} rows": (override, n)
        for name, override in cases.items()
        for n in (1, 3, 40)
    }
    rows, expected = [], []
    for symbol, (override, n_rows) in groups.items():
        random_rows = [
            {name: 100 + rng.randrange(256) / 64 for name in LABELLED.columns.names}
            | {"symbol": symbol, "volume": rng.randrange(10**7)}
            for _ in range(n_rows)
        ]
        group = [row | override(row) for row in random_rows]
        fitted = plain.least_squares(group)
        rows += group
        expected.append(
            {"symbol": symbol, **fitted, "mse": plain.rmse(fitted, group) ** 2}
        )
    fits = moments.fit(
        moments.compute_moments(make_df(spark, LABELLED, rows), "symbol"), "moments"
    )
    result = fits.withColumn("mse", moments.mean_squared_error("moments")).drop(
        "moments"
    )
    assert_same_rows(result, expected, FIT_TOLERANCE)


def test_r_squared_is_not_a_squared_correlation(spark):
    closes = [5.0] * 12 + [0.0, 1.0, 2.0, 3.0]
    history = make_df(
        spark, BAR_HISTORY, [bar(i, i, close) for i, close in enumerate(closes)]
    )
    anticorrelated_model = make_df(
        spark, SAVED_MODELS, [model(1, intercept=3.0, w_close=-1.0)]
    )
    assert training.evaluate_models(
        history, anticorrelated_model
    ).first().r2 == pytest.approx(-3)


def test_training_overwrites_scoring_model_unless_history_is_too_short(
    spark, tmp_path, caplog
):
    path = str(tmp_path / "model")
    bars = make_df(spark, BAR_HISTORY, [bar(1, 0, 50.0, "OTHER")])
    for step in (1.0, 2.0):
        history = append_parquet_file(
            tmp_path / f"history-{step}", BAR_HISTORY, make_trending_bars("A", 20, step)
        )
        with caplog.at_level(logging.INFO, "tickloom"):
            training.train_pooled_model(spark, history, path)
        assert load_scorer(spark, path)(bars).first().predicted_price == pytest.approx(
            50 + step
        )
    assert "Test R²: 1.0000" in caplog.text

    short_history = append_parquet_file(
        tmp_path / "too-short", BAR_HISTORY, make_trending_bars("A", 2)
    )
    assert training.train_pooled_model(spark, short_history, path).isEmpty()
    assert load_scorer(spark, path)(bars).first().predicted_price == pytest.approx(52)


def test_symbols_with_too_few_rows_are_reported_as_skipped(spark, tmp_path):
    rows = [
        *make_trending_bars("A", 39),
        *make_trending_bars("B", 38),
        *make_trending_bars("C", 1),
        bar(1, 0, None, "D"),
    ]
    history = append_parquet_file(tmp_path / "history", BAR_HISTORY, rows)
    path = str(tmp_path / "models")
    assert to_sorted_tuples(
        training.train_symbol_models(spark, history, path), "symbol"
    ) == [("A",)]
    skipped = spark.read.parquet(resolve_current_path(spark, f"{path}/skipped"))
    assert to_sorted_tuples(skipped) == [("B",), ("C",), ("D",)]


def test_scoring_can_load_the_best_ridge_models(spark, tmp_path):
    history = append_parquet_file(
        tmp_path / "history", BAR_HISTORY, make_trending_bars("A", 60)
    )
    training.tune_symbol_models(spark, history, str(tmp_path / "models"))
    bars = make_df(spark, BAR_HISTORY, [bar(1, 0, 50.0), bar(2, 0, 50.0, "B")])
    scored = load_scorer(spark, str(tmp_path / "models"))(bars)
    assert to_sorted_tuples(scored, "predicted_price") == [
        (None,),
        (pytest.approx(51, abs=1e-3),),
    ]

"""Tests for the store and model maintenance jobs. Malformed payloads are synthetic."""

import json
from contextlib import closing

import pytest

from tests import brute_force as plain
from tests.support import (
    assert_same_rows,
    at,
    bar,
    append_parquet_file,
    connect_duckdb,
    make_df,
    make_message,
    model,
    make_poll,
    read_rows,
    stored,
    to_sorted_tuples,
)
from tickloom.catalog import expected_sql
from tickloom.models.scoring import get_latest_models
from tickloom.plans import dashboard
from tickloom.schemas import COEFFICIENTS
from tickloom.sources.feeds import Folder
from tickloom.sources.tables import (
    BAR_HISTORY,
    BAR_MESSAGES,
    PREDICTIONS,
    SAVED_MODELS,
    VENDOR_POLLS,
    read_store,
)
from tickloom.streaming import live_chart, model_updates, retraining, upkeep


@pytest.fixture
def models(tmp_path):
    return append_parquet_file(
        tmp_path / "models", SAVED_MODELS, [model(1, intercept=1.0), model(2, "B")]
    )


def test_maintain_store_is_idempotent_and_accepts_its_own_output(spark, paths, models):
    topic, store, first_output, second_output, work_dir = paths(
        "topic", "store", "first", "second", "work"
    )
    append_parquet_file(
        store, PREDICTIONS, [stored(50, 0), stored(51, 1), stored(52, 1, ts_text="NaT")]
    )
    source = Folder(
        append_parquet_file(topic, BAR_MESSAGES, [make_message(1, 0, 20.0)])
    )
    columns = ("ts", "predicted_price", "origin", "n_versions")
    for _ in range(2):
        result = upkeep.maintain_store(
            spark, source, models, store, first_output, work_dir
        )
        assert to_sorted_tuples(result, *columns) == [
            (at(0), 21.0, "live", 2),
            (at(1), 11.0, "stored", 1),
        ]
    assert to_sorted_tuples(
        PREDICTIONS.read(spark, f"{work_dir}/invalid_times"), "pred_id"
    ) == [(52,)]

    append_parquet_file(topic, BAR_MESSAGES, [make_message(2, 0, 30.0)])
    result = upkeep.maintain_store(
        spark, source, models, first_output, second_output, work_dir
    )
    assert to_sorted_tuples(result, *columns) == [
        (at(0), 31.0, "live", 3),
        (at(1), 11.0, "stored", 1),
    ]
    assert dashboard.chart_candles(read_store(spark, second_output)).count() == 2


def test_maintain_store_raises_on_missing_price_column(spark, paths, models, tmp_path):
    topic, store, target, work_dir = paths("topic", "store", "target", "work")
    make_df(spark, PREDICTIONS, [stored(1, 0)]).drop("high").write.parquet(store)
    with pytest.raises(ValueError, match="columns: high"):
        upkeep.maintain_store(spark, Folder(topic), models, store, target, work_dir)
    assert not (tmp_path / "target").exists()


def test_retraining_matches_exact_fits_on_recent_merged_history(spark, data_dir):
    merged = connect_duckdb(data_dir).sql(
        expected_sql()["merge_live_bars_into_history"]
    )
    bars = merged.select("*, 0 AS bar_id").to_arrow_table().to_pylist()
    days_by_symbol = {}
    for row in bars:
        days_by_symbol.setdefault(row["symbol"], set()).add(row["ts"].date())
    recent_bars = [
        row
        for row in bars
        if row["ts"].date() in sorted(days_by_symbol[row["symbol"]])[-6:]
    ]
    saved_models = sorted(
        read_rows(SAVED_MODELS, data_dir), key=lambda row: row["model_id"]
    )
    latest_models = {row["symbol"]: row for row in saved_models}
    expected = []
    for symbol, labelled in plain.labelled_by_symbol(recent_bars).items():
        (train, test), old_model = plain.split(labelled), latest_models.get(symbol)
        if len(train) >= 30:
            fitted = plain.least_squares(train)
            expected.append(
                {"symbol": symbol, "n_train": len(train), "n_test": len(test)}
                | {
                    "train_rmse": plain.rmse(fitted, train),
                    "test_rmse": plain.rmse(fitted, test),
                }
                | {"old_model_id": old_model and old_model["model_id"]}
                | {"old_rmse": old_model and plain.rmse(old_model, test)}
            )
    assert_same_rows(
        retraining.retrain_on_merged_history(spark, data_dir), expected, 1e-7
    )


@pytest.mark.parametrize("upserted", [False, True])
def test_retraining_deploys_only_the_refitted_symbols(spark, paths, models, upserted):
    topic, history, serving, work_dir = paths("topic", "history", "serving", "work")
    if upserted:
        model_updates.serving_table(spark, serving).upsert(
            SAVED_MODELS.read(spark, models), "all"
        )
        models = serving
    append_parquet_file(
        history, BAR_HISTORY, [bar(n, n, 10.0 + 2 * n) for n in range(30)]
    )
    live_messages = [make_message(n, n, 10.0 + 2 * n) for n in range(20, 50)]
    source = Folder(append_parquet_file(topic, BAR_MESSAGES, live_messages))
    deployed = []
    for _ in range(2):
        report = retraining.retrain(spark, source, history, models, work_dir)
        latest_models = get_latest_models(SAVED_MODELS.read(spark, models))
        deployed.append(to_sorted_tuples(latest_models, "symbol", *COEFFICIENTS))
    assert to_sorted_tuples(report, "n_train", "n_test", "test_r2") == [
        (39, 10, pytest.approx(1))
    ]
    assert deployed[0] == deployed[1]
    assert [row[:2] for row in deployed[0]] == [("A", pytest.approx(2)), ("B", 0.0)]


def test_live_chart_filters_by_symbol_and_resumes_from_checkpoint(spark, paths, models):
    polls, topic, *outputs = paths(
        "polls", "topic", "store", "rejects", "incomplete", "checkpoint"
    )

    def stream_charts(symbol, refresh_seconds):
        feeds = Folder(polls, VENDOR_POLLS), Folder(topic)
        options = {"symbol": symbol, "refresh_seconds": refresh_seconds}
        return live_chart.serve_chart(spark, *feeds, models, *outputs, **options)

    append_parquet_file(
        polls,
        VENDOR_POLLS,
        [make_poll(1, bar(0, 0)), make_poll(2, bar(0, 9), symbol="B")],
    )
    (unknown_symbol_chart,) = stream_charts("a", None)
    append_parquet_file(polls, VENDOR_POLLS, [make_poll(3, bar(0, 0), bar(0, 1, 12.0))])
    with closing(stream_charts("A", 1)) as charts:
        chart = next(chart for chart, _ in zip(charts, range(120)) if chart.count() > 1)
        actual = to_sorted_tuples(
            chart, "position", "pred_id", "latest_close", "latest_predicted"
        )
    assert actual == [(1, 1, 12.0, 13.0), (2, 3, 12.0, 13.0)]
    assert (
        unknown_symbol_chart.isEmpty()
        and unknown_symbol_chart.dtypes == chart.dtypes
        and not spark.streams.active
    )

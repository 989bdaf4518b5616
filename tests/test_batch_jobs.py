"""Tests for batch entry point guarantees beyond the results of their named queries."""

from pathlib import Path

import pytest

from tests.support import (
    at,
    bar,
    append_parquet_file,
    make_df,
    model,
    physical_plan,
    stored,
    make_tick,
    to_sorted_tuples,
)
from tickloom.operators.candles import resample
from tickloom.plans import bars, dashboard, forecasts, maintenance
from tickloom.sources.tables import (
    BAR_HISTORY,
    PREDICTIONS,
    SAVED_MODELS,
    TICKS,
    read_store,
)

STORED_PREDICTIONS = [
    stored(1, 0, 5.0),
    stored(2, 0, 6.0),
    stored(3, 1440),
    stored(4, 0, ts_text="NaT"),
]


@pytest.mark.parametrize(
    "job, table, rows",
    [
        (maintenance.migrate_store, PREDICTIONS, STORED_PREDICTIONS),
        (maintenance.compact_store, PREDICTIONS, STORED_PREDICTIONS),
        (bars.write_bars, TICKS, [make_tick(1, 0), make_tick(1, 0), make_tick(2, 5)]),
    ],
)
def test_job_is_idempotent_and_preserves_source(spark, tmp_path, job, table, rows):
    source = append_parquet_file(tmp_path / "source", table, rows)
    target = str(tmp_path / "target")
    source_snapshot = {path: path.read_bytes() for path in Path(source).iterdir()}
    assert (
        to_sorted_tuples(job(spark, source, target))
        == to_sorted_tuples(job(spark, source, target))
        != []
    )
    assert {
        path: path.read_bytes() for path in Path(source).iterdir()
    } == source_snapshot


def test_migration_partitions_by_day_and_quarantines_invalid_timestamps(
    spark, tmp_path
):
    target = tmp_path / "typed"
    maintenance.migrate_store(
        spark,
        append_parquet_file(tmp_path / "store", PREDICTIONS, STORED_PREDICTIONS),
        str(target),
    )
    assert {path.name for path in target.glob("*/day=*")} == {
        "day=2025-11-03",
        "day=2025-11-04",
    }
    invalid_df = PREDICTIONS.read(spark, str(target / "invalid_times"))
    assert to_sorted_tuples(invalid_df, "pred_id", "ts_text") == [(4, "NaT")]


@pytest.mark.parametrize("job", [maintenance.migrate_store, maintenance.compact_store])
def test_dashboard_reads_rewritten_store_without_parsing_timestamps(
    spark, tmp_path, job
):
    raw_path = append_parquet_file(tmp_path / "store", PREDICTIONS, STORED_PREDICTIONS)
    typed_path = str(tmp_path / "typed")
    job(spark, raw_path, typed_path)
    before, after = (
        dashboard.latest_insight(read_store(spark, path))
        for path in (raw_path, typed_path)
    )
    assert to_sorted_tuples(after) == to_sorted_tuples(before)
    assert "RLIKE" not in physical_plan(after)


def test_rescored_output_is_readable_as_store(spark, tmp_path):
    store_path = append_parquet_file(
        tmp_path / "store", PREDICTIONS, [stored(1, 0, predicted_price=3.0)]
    )
    models_path = append_parquet_file(
        tmp_path / "models", SAVED_MODELS, [model(1, intercept=1.0)]
    )
    forecasts.rescore_store(spark, store_path, models_path, str(tmp_path / "new"))
    rescored_df = read_store(spark, str(tmp_path / "new"))
    assert to_sorted_tuples(rescored_df, "close", "volume", "predicted_price") == [
        (10.0, 100, 11.0)
    ]


def test_select_period_filters_by_symbol_and_time_range(spark):
    rows = [bar(day, 1440 * day) for day in (0, 1, 4, 5)] + [bar(9, 1440, symbol="B")]
    history = make_df(spark, BAR_HISTORY, rows)
    assert to_sorted_tuples(bars.select_period(history, 1), "bar_id") == [(5,), (9,)]
    filtered_df = bars.select_period(
        history, symbols=["A"], start=at(days=1), end=at(days=5)
    )
    assert to_sorted_tuples(filtered_df, "bar_id", "days_back") == [(1, 2), (4, 1)]


def test_resample_rejects_intervals_that_cross_midnight(spark):
    with pytest.raises(ValueError, match="must divide"):
        resample(make_df(spark, BAR_HISTORY, []), [5, 7])


def test_scoring_uses_latest_model_as_of_bar_timestamp(spark):
    saved_models = [
        model(2, saved_at=at(5)),
        model(3, saved_at=at(5)),
        model(1, saved_at=at(7)),
    ]
    history = make_df(
        spark, BAR_HISTORY, [bar(i, i) for i in (0, 5, 6, 7)] + [bar(9, 9, symbol="B")]
    )
    scored_df = forecasts.score_point_in_time(
        history, make_df(spark, SAVED_MODELS, saved_models)
    )
    assert to_sorted_tuples(scored_df, "bar_id", "model_id") == [
        (0, None),
        (5, 3),
        (6, 3),
        (7, 1),
        (9, None),
    ]

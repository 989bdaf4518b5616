import re

import pytest

from tests.support import (
    INF,
    assert_same_rows,
    append_parquet_file,
    connect_duckdb,
    make_df,
    to_dicts,
    settings,
    stored,
    to_sorted_tuples,
)
from tickloom.catalog import expected_sql
from tickloom.plans import dashboard
from tickloom.sources.tables import PREDICTIONS, read_store


def test_five_minute_window_is_inclusive_and_keeps_duplicates(spark):
    rows = [stored(i, i) for i in range(10)] + [
        stored(10, 9),
        stored(11, -500, symbol="B"),
    ]
    candles = dashboard.chart_candles(make_df(spark, PREDICTIONS, rows))
    assert to_sorted_tuples(candles, "pred_id", "position") == [
        *zip(range(4, 11), range(1, 8)),
        (11, 1),
    ]


def test_all_time_window_is_bounded(spark):
    rows = [stored(1, -1_000_000), stored(2, -999_999), stored(3, 0)]
    candles = dashboard.chart_candles(make_df(spark, PREDICTIONS, rows), "All Time")
    assert to_sorted_tuples(candles, "pred_id") == [(2,), (3,)]


def test_candles_are_ordered_by_parsed_timestamp(spark):
    timestamps = ["2025-11-02 01:10:00-05:00", "2025-11-02 01:30:00-04:00"]
    store = make_df(
        spark,
        PREDICTIONS,
        [stored(i, 0, ts_text=text) for i, text in enumerate(timestamps)],
    )
    assert to_sorted_tuples(
        dashboard.chart_candles(store, 60), "position", "pred_id"
    ) == [(1, 1), (2, 0)]


def test_chart_scans_store_only_twice_with_skewed_symbol(spark, paths, as_if_huge):
    rows = [stored(n, n, symbol="A" if n % 2 else f"S{n}") for n in range(200)]
    store = read_store(spark, append_parquet_file(*paths("store"), PREDICTIONS, rows))
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    assert (
        len(
            to_dicts(
                dashboard.chart_candles(store.mapInArrow(count_rows, store.schema))
            )
        )
        == 103
    )
    assert rows_read.value == 2 * len(rows)


def test_rejects_unknown_time_frame():
    with pytest.raises(ValueError, match="1 Hour"):
        dashboard.parse_time_frame("1 Fortnight")


def test_insight_describes_latest_record(spark, data_dir):
    insights = dashboard.dashboard_latest_insight(spark, data_dir)
    expected = connect_duckdb(data_dir).sql(expected_sql()["stream_latest_insight"])
    assert_same_rows(
        insights.drop("close_text", "insight"), expected.select("* EXCLUDE (n_rows)")
    )
    for row in to_dicts(insights):
        prefix, predicted_text = row["insight"].split(" | Predicted Price: ")
        assert prefix == f"Latest Close: {row['close_text']}"
        assert (None if predicted_text == "N/A" else float(predicted_text)) == row[
            "predicted_price"
        ]


def test_formats_close_to_two_decimals_with_half_even_rounding(spark):
    closes = [
        230.125,
        230.375,
        1.005,
        2.675,
        0.005,
        0.0,
        -0.001,
        1234567.891,
        1e12 + 0.125,
    ]
    closes += [number / 1000 for number in range(5, 3000, 10)]
    rows = [
        stored(i, 0, close, f"S{i}") for i, close in enumerate([*closes, None, INF])
    ]
    insights = dashboard.latest_insight(make_df(spark, PREDICTIONS, rows))
    formatted_closes = [
        text for _, text in to_sorted_tuples(insights, "pred_id", "close_text")
    ]
    assert formatted_closes == [*[f"{close:.2f}" for close in closes], "N/A", "N/A"]


@pytest.mark.parametrize("name", ["", "unwritten"])
def test_empty_store_returns_no_rows_with_full_schema(spark, tmp_path, name):
    store = read_store(spark, str(tmp_path / name))
    for view in (dashboard.chart_candles, dashboard.latest_insight):
        assert view(store).isEmpty()
        assert (
            view(store).dtypes
            == view(make_df(spark, PREDICTIONS, [stored(1, 0)])).dtypes
        )


def test_rejects_store_missing_required_columns(spark, tmp_path):
    path = str(tmp_path / "store")
    make_df(spark, PREDICTIONS, [stored(1, 0)]).drop("ts_text", "low").write.parquet(
        path
    )
    with pytest.raises(ValueError, match="ts_text, low"):
        read_store(spark, path)


def test_missing_symbol_column_uses_default_symbol(spark, tmp_path):
    path = str(tmp_path / "store")
    make_df(spark, PREDICTIONS, [stored(1, 0)]).drop("symbol").write.parquet(path)
    assert to_sorted_tuples(
        dashboard.chart_candles(read_store(spark, path)), "symbol"
    ) == [("ZQX1",)]


def test_missing_optional_columns_read_as_null(spark, tmp_path):
    path = str(tmp_path / "store")
    make_df(spark, PREDICTIONS, [stored(1, 0)]).drop(
        "volume", "predicted_price"
    ).write.parquet(path)
    insights = dashboard.latest_insight(read_store(spark, path))
    assert to_sorted_tuples(insights, "volume", "insight") == [
        (None, "Latest Close: 10.00 | Predicted Price: N/A")
    ]

"""Candlestick dashboard queries: trailing candles, time frames and the latest prediction.

A time frame is an inclusive lookback from each symbol's latest stored timestamp, not from
wall-clock time. It only filters: bars are neither resampled nor deduplicated.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, lit

from tickloom.functions.times import MICROS_PER_MINUTE, MINUTES_PER_DAY
from tickloom.models.scoring import get_latest_models, score_by_symbol
from tickloom.operators.candles import build_bars
from tickloom.operators.cleaning import (
    get_latest_versions,
    nullify_non_finite,
    filter_valid_timestamps,
)
from tickloom.operators.series import RunningAggregate, Series
from tickloom.operators.skew import materialize_if_large
from tickloom.operators.temporal import trailing_intervals, trailing_window, with_anchor
from tickloom.schemas import BAR_VALUES, PRICES
from tickloom.sources.tables import PREDICTIONS, SAVED_MODELS, TICKS, read_store

# The dashboard's time frames and their lengths in minutes. Even "All Time" is finite.
TIME_FRAMES = {
    "1 Minute": 1,
    "3 Minutes": 3,
    "5 Minutes": 5,
    "10 Minutes": 10,
    "15 Minutes": 15,
    "30 Minutes": 30,
    "1 Hour": 60,
    "2 Hours": 120,
    "4 Hours": 240,
    "6 Hours": 360,
    "12 Hours": 720,
    "24 Hours": 1440,
    "1 Week": 10080,
    "1 Month": 43200,
    "1 Year": 525600,
    "All Time": 999999,
}
DEFAULT_TIME_FRAME = "5 Minutes"


def parse_time_frame(time_frame: int | str) -> int:
    """Return the length in minutes of a time frame given as a number of minutes or a label."""
    if isinstance(time_frame, int) or time_frame.isdecimal():
        return int(time_frame)
    if time_frame not in TIME_FRAMES:
        raise ValueError(
            f"unknown time frame {time_frame!r}; choose from {', '.join(TIME_FRAMES)}"
        )
    return TIME_FRAMES[time_frame]


def chart_candles(
    store: DataFrame,
    time_frame: int | str = DEFAULT_TIME_FRAME,
    symbols: Sequence[str] | None = None,
) -> DataFrame:
    """Return stored candles in a time frame for all or selected symbols, numbered in time order."""
    candles = _build_chart_series(
        _filter_symbols(store, symbols).drop("volume", "predicted_price"), time_frame
    ).rows()
    return candles.select("pred_id", "symbol", "ts", "position", *PRICES)


def build_instrument_chart(
    store: DataFrame, symbol: str, time_frame: int | str = DEFAULT_TIME_FRAME
) -> DataFrame:
    """Return a symbol's candles and predictions, with the latest close and prediction on each row.

    The latest values come from the chart's last candle, so they are always consistent with it.
    """
    latest_agg = RunningAggregate(
        "max", "struct(ts, pred_id, close, predicted_price)", "all"
    )
    candles = (
        _build_chart_series(_filter_symbols(store, [symbol]), time_frame)
        .running(newest=latest_agg)
        .rows()
    )
    return candles.selectExpr(
        *("pred_id", "symbol", "ts", "position", *PRICES, "predicted_price"),
        "newest.close AS latest_close",
        "newest.predicted_price AS latest_predicted",
    )


def _filter_symbols(store: DataFrame, symbols: Sequence[str] | None) -> DataFrame:
    return store if symbols is None else store.filter(col("symbol").isin(list(symbols)))


def _build_chart_series(store: DataFrame, time_frame: int | str) -> Series:
    recent_candles = materialize_if_large(
        trailing_window(filter_valid_timestamps(store), parse_time_frame(time_frame))
    )
    return Series.of(recent_candles, ["symbol"], ["ts", "pred_id"]).numbered()


def latest_insight(store: DataFrame, symbols: Sequence[str] | None = None) -> DataFrame:
    """Return the latest row for all or selected symbols, with a close and prediction summary."""
    valid_rows = filter_valid_timestamps(_filter_symbols(store, symbols))
    latest_rows = nullify_non_finite(
        get_latest_versions(valid_rows, ["symbol"], "ts", "pred_id")
    )
    return latest_rows.selectExpr(
        "symbol",
        "pred_id",
        "ts",
        "close",
        "predicted_price",
        "volume",
        "coalesce(format_number(close, '0.00'), 'N/A') AS close_text",
        """concat(
            'Latest Close: ', close_text,
            ' | Predicted Price: ', coalesce(string(predicted_price), 'N/A')
        ) AS insight""",
    )


def summarize_time_frames(store: DataFrame) -> DataFrame:
    """Summarize the time span and price range of each symbol's chart for every time frame.

    Frames are nested, so each row is aggregated once, in the shortest frame that contains it, and
    only these partial aggregates are replicated for the longer frames.
    """
    frame_minutes = sorted(TIME_FRAMES.values())
    age_sql = "unix_micros(anchor) - unix_micros(ts)"
    cases = " ".join(
        f"WHEN {age_sql} <= {n * MICROS_PER_MINUTE} THEN {n}" for n in frame_minutes
    )
    partial_aggregates = (
        with_anchor(nullify_non_finite(filter_valid_timestamps(store)))
        .groupBy("symbol", expr(f"CASE {cases} END AS shortest_frame"))
        .agg(
            expr("count(*) AS n_candles"),
            expr("min(struct(ts, pred_id, open)) AS earliest"),
            expr("max(struct(ts, pred_id, close)) AS latest"),
            expr("max(high) AS high"),
            expr("min(low) AS low"),
        )
    )
    return (
        partial_aggregates.withColumn("minutes", explode(lit(frame_minutes)))
        .filter("minutes >= shortest_frame")
        .groupBy("symbol", "minutes")
        .agg(
            expr("sum(n_candles) AS n_candles"),
            expr("min(earliest).ts AS first_ts"),
            expr("max(latest).ts AS last_ts"),
            expr("min(earliest).open AS first_open"),
            expr("max(latest).close AS last_close"),
            expr("max(high) AS max_high"),
            expr("min(low) AS min_low"),
        )
    )


def build_scored_candles(
    ticks: DataFrame, models: DataFrame, candle_minutes: int, time_frame: int | str
) -> DataFrame:
    """Build candles from trades, keep those within a time frame, and predict each next close."""
    candles = build_bars(ticks, candle_minutes)
    recent_candles = trailing_intervals(
        candles, parse_time_frame(time_frame), candle_minutes
    )
    scored = score_by_symbol(recent_candles, get_latest_models(models))
    return scored.select("symbol", "ts", *BAR_VALUES, "predicted_price")


def dashboard_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's stored candles for the trailing five minutes."""
    return chart_candles(read_store(spark, PREDICTIONS.path(data_dir)))


def dashboard_latest_insight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest close, prediction and volume, with the dashboard summary line."""
    return latest_insight(read_store(spark, PREDICTIONS.path(data_dir)))


def dashboard_time_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time span and price range of each symbol's chart for all sixteen time frames."""
    return summarize_time_frames(read_store(spark, PREDICTIONS.path(data_dir)))


def hourly_candles_last_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and score each symbol's hourly candles for the trailing day from raw trades."""
    ticks = TICKS.load(spark, data_dir)
    models = SAVED_MODELS.load(spark, data_dir)
    return build_scored_candles(
        ticks, models, candle_minutes=60, time_frame=MINUTES_PER_DAY
    )

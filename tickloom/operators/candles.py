"""Aggregate trades into OHLCV candles and resample candles to longer intervals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    expr,
    lag,
    lit,
    max_by,
    min_by,
    row_number,
)

from tickloom.functions.times import MINUTES_PER_DAY, floor_time
from tickloom.operators.cleaning import (
    drop_incomplete,
    get_latest_versions,
    filter_valid_trades,
    with_day,
)
from tickloom.operators.skew import apply_with_shared_shuffle


def trade_aggregates(order_by: str = "struct(ts, tick_id)") -> list[Column]:
    """Return OHLCV aggregates for trades. By default, `tick_id` breaks timestamp ties."""
    return [
        min_by("price", expr(order_by)).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        max_by("price", expr(order_by)).alias("close"),
        F.sum("size").alias("volume"),
        count("*").alias("n_ticks"),
    ]


def bar_aggregates() -> list[Column]:
    """Return OHLCV aggregates for bars. Timestamps must be unique within each group."""
    return [
        min_by("open", "ts").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("close", "ts").alias("close"),
        F.sum("volume").alias("volume"),
        count("*").alias("n_bars"),
    ]


def build_bars(ticks: DataFrame, minutes: int = 1) -> DataFrame:
    """Aggregate valid trades into one bar per symbol and interval; `ts` is the interval start."""
    keys = ["start", "symbol"]

    def aggregate_with_window(trades: DataFrame) -> DataFrame:
        window = Window.partitionBy(keys).orderBy("ts", "tick_id")
        ranked = trades.withColumns(
            {
                "place": row_number().over(window),
                "previous": lag("tick_id").over(window),
            }
        )
        deduplicated = ranked.filter("previous IS DISTINCT FROM tick_id")
        return deduplicated.groupBy(keys).agg(*trade_aggregates("place"))

    def aggregate_hot_keys(trades: DataFrame) -> DataFrame:
        return (
            trades.drop("received_at").distinct().groupBy(keys).agg(*trade_aggregates())
        )

    bucketed = filter_valid_trades(ticks).withColumn("start", floor_time("ts", minutes))
    bars = apply_with_shared_shuffle(
        bucketed, keys, aggregate_with_window, if_hot=aggregate_hot_keys
    )
    return bars.selectExpr("symbol", "start AS ts", "* EXCEPT (symbol, start)")


def resample(history: DataFrame, intervals: Sequence[int]) -> DataFrame:
    """Resample the latest version of each bar to each of `intervals`, given in minutes.

    Every interval must divide a day evenly, so that no candle crosses UTC midnight and all
    intervals can share one shuffle by symbol and day.
    """
    if not intervals or any(
        minutes <= 0 or MINUTES_PER_DAY % minutes for minutes in intervals
    ):
        raise ValueError(
            f"candle lengths must divide {MINUTES_PER_DAY} minutes: {intervals}"
        )

    def aggregate(bars: DataFrame) -> DataFrame:
        return (
            drop_incomplete(
                get_latest_versions(bars, ["symbol", "day", "ts"], "bar_id")
            )
            .withColumn("minutes", explode(lit(sorted(set(intervals)))))
            .groupBy(
                "symbol", "day", "minutes", floor_time("ts", "minutes").alias("start")
            )
            .agg(*bar_aggregates())
        )

    candles = apply_with_shared_shuffle(with_day(history), ["symbol", "day"], aggregate)
    return candles.selectExpr(
        "minutes", "symbol", "start AS ts", "* EXCEPT (minutes, symbol, day, start)"
    )

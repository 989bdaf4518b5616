"""Approximate monitoring metrics computed from compact, mergeable sketches."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, percentile_approx, theta_sketch_estimate

from tickloom.functions.times import elapsed, floor_time, utc_date
from tickloom.operators.cleaning import filter_valid_timestamps, filter_valid_trades
from tickloom.operators.messages import extract_valid_bars
from tickloom.operators.skew import apply_with_shared_shuffle
from tickloom.sources.outputs import save_table
from tickloom.sources.tables import BAR_MESSAGES, PREDICTIONS, TICKS
from tickloom.storage import scratch_folder

# Limits a quantile's rank error to 0.1% of the rows in its group.
_QUANTILE_ACCURACY = 1_000
# A sketch of 2^14 hashes is exact up to that count, and has a standard error of 0.8% beyond it.
_SKETCH_LG_NOM_ENTRIES = 14


def estimate_price_quantiles(ticks: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of trade prices per symbol and UTC day."""

    def aggregate_quantiles(df: DataFrame) -> DataFrame:
        quantiles = percentile_approx("price", [0.05, 0.5, 0.95], _QUANTILE_ACCURACY)
        grouped_trades = filter_valid_trades(df).distinct().groupBy("symbol", "day")
        return grouped_trades.agg(count("*").alias("n_ticks"), quantiles.alias("q"))

    trades = ticks.select(
        "symbol", utc_date("ts").alias("day"), "tick_id", "price", "size"
    )
    return apply_with_shared_shuffle(
        trades, ["symbol", "day"], aggregate_quantiles
    ).selectExpr(
        "symbol", "day", "n_ticks", "q[0] AS p05", "q[1] AS p50", "q[2] AS p95"
    )


def estimate_delay_quantiles(messages: DataFrame) -> DataFrame:
    """Estimate latency quantiles of valid bars, in milliseconds, per UTC hour of arrival."""
    return (
        extract_valid_bars(messages, "received_at")
        .withColumn("delay", elapsed("ts", "received_at", unit_micros=1_000))
        .groupBy(floor_time("received_at", 60).alias("hour_start"))
        .agg(
            count("*").alias("n_messages"),
            percentile_approx("delay", [0.5, 0.95], _QUANTILE_ACCURACY).alias("q"),
            F.max("delay").alias("max_ms"),
        )
        .selectExpr(
            "hour_start", "n_messages", "q[0] AS p50_ms", "q[1] AS p95_ms", "max_ms"
        )
    )


def build_daily_sketches(store: DataFrame) -> DataFrame:
    """Build sketches of distinct bars and symbols, with one row per UTC day.

    Theta sketches depend only on the set of values, so duplicates and row order do not affect them.
    """
    return (
        filter_valid_timestamps(store)
        .groupBy(utc_date("ts").alias("day"))
        .agg(
            expr("count(*) AS n_rows"),
            expr(
                f"theta_sketch_agg(xxhash64(symbol, ts), {_SKETCH_LG_NOM_ENTRIES}) AS bars"
            ),
            expr(
                f"theta_sketch_agg(xxhash64(symbol), {_SKETCH_LG_NOM_ENTRIES}) AS symbols"
            ),
        )
    )


def estimate_distinct(sketches: DataFrame) -> DataFrame:
    """Estimate distinct bars and symbols per day, and cumulative distinct symbols.

    Only the output of `build_daily_sketches` is needed.
    """
    window = Window.orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cumulative_sketch = expr(
        f"theta_union_agg(symbols, {_SKETCH_LG_NOM_ENTRIES})"
    ).over(window)
    return sketches.select(
        "day",
        "n_rows",
        theta_sketch_estimate("bars").alias("est_bars"),
        theta_sketch_estimate("symbols").alias("est_symbols"),
        theta_sketch_estimate(cumulative_sketch).alias("est_symbols_to_date"),
    )


def find_heavy_hitters(df: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return the symbols that account for at least `min_share` of all rows.

    Partial aggregation before the shuffle makes exact counts as cheap as a sketch.
    """
    counts = df.groupBy("symbol").agg(count("*").alias("est_rows"))
    total = df.select(count("*")).scalar()
    return counts.withColumn("total_rows", total).filter(
        f"est_rows >= {min_share} * total_rows"
    )


def approx_trade_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p5, p50 and p95 trade prices per symbol and day."""
    return estimate_price_quantiles(TICKS.load(spark, data_dir))


def approx_message_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly latency quantiles for bars arriving on the topic."""
    return estimate_delay_quantiles(BAR_MESSAGES.load(spark, data_dir))


def approx_distinct_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the store's daily distinct bars and symbols, and symbols to date.

    The estimates are computed from saved daily sketches.
    """
    sketches = build_daily_sketches(PREDICTIONS.load(spark, data_dir))
    return estimate_distinct(save_table(sketches, scratch_folder(spark, "sketches")))


def approx_heavy_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbols that account for at least 0.1% of the trade feed."""
    return find_heavy_hitters(TICKS.load(spark, data_dir))

"""Incrementally updated dashboard tables that avoid rescanning the prediction store on refresh."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tickloom.functions.times import add_minutes
from tickloom.operators.cleaning import nullify_non_finite, filter_valid_timestamps
from tickloom.operators.temporal import trailing_window
from tickloom.schemas import (
    BAR_KEY,
    DOUBLE,
    LONG,
    PRICE_FIELDS,
    PRICES,
    STRING,
    TIMESTAMP,
    schema,
)
from tickloom.sources.feeds import Folder
from tickloom.sources.outputs import KeyedTable
from tickloom.sources.tables import PREDICTIONS
from tickloom.streaming.replay import replay
from tickloom.streaming.runner import LIVE_TRIGGER_INTERVAL, Job, sink_micro_batches

LATEST_VALUES_SCHEMA = schema(
    symbol=STRING,
    pred_id=LONG,
    ts=TIMESTAMP,
    close=DOUBLE,
    predicted_price=DOUBLE,
    volume=LONG,
    n_rows=LONG,
)
CHART_CANDLES_SCHEMA = schema(
    symbol=STRING, ts=TIMESTAMP, pred_id=LONG, **PRICE_FIELDS, n_versions=LONG
)


def latest_values_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table holding the latest record and row count for each symbol."""
    return KeyedTable(spark, path, LATEST_VALUES_SCHEMA, ["symbol"])


def chart_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table holding the latest version of each candle in its symbol's trailing window."""
    return KeyedTable(spark, path, CHART_CANDLES_SCHEMA, BAR_KEY)


def start_latest_values(
    spark: SparkSession,
    source: Folder,
    target: str,
    checkpoint: str,
    every: str | None = LIVE_TRIGGER_INTERVAL,
) -> Job:
    """Start a stream that upserts each symbol's latest record, with one state row per symbol."""
    latest_df = (
        nullify_non_finite(filter_valid_timestamps(source.stream(spark)))
        .groupBy("symbol")
        .agg(
            expr("max(struct(ts, pred_id, close, predicted_price, volume)) AS newest"),
            expr("count(*) AS n_rows"),
        )
        .select("symbol", "newest.*", "n_rows")
    )
    upsert = latest_values_table(spark, target).upsert
    return [sink_micro_batches(latest_df, upsert, checkpoint, every, mode="update")]


def compute_chart_changes(
    existing_df: DataFrame, incoming_df: DataFrame, minutes: int
) -> DataFrame:
    """Return new and updated candles, plus existing candles flagged as `expired` for deletion."""
    recent_df = trailing_window(
        filter_valid_timestamps(incoming_df), minutes
    ).selectExpr(*BAR_KEY, "pred_id", *PRICES, "1L AS n_versions", "true AS is_new")
    candles = (
        recent_df.unionByName(existing_df.withColumn("is_new", lit(False)))
        .groupBy(*BAR_KEY)
        .agg(
            expr("max(pred_id) AS pred_id"),
            *[expr(f"max_by({name}, pred_id) AS {name}") for name in PRICES],
            expr("sum(n_versions) AS n_versions"),
            expr("bool_or(is_new) AS changed"),
            expr("bool_or(NOT is_new) AS was_shown"),
        )
    )
    # Partitions are bounded here: a symbol has at most one row per second across two time frames.
    return (
        candles.withColumn("anchor", F.max("ts").over(Window.partitionBy("symbol")))
        .withColumn("expired", col("ts") < add_minutes("anchor", -minutes))
        .filter("IF(expired, was_shown, changed)")
    )


def start_chart(
    spark: SparkSession,
    source: Folder,
    target: str,
    checkpoint: str,
    every: str | None = LIVE_TRIGGER_INTERVAL,
    minutes: int = 60,
) -> Job:
    """Start a stream that maintains each symbol's chart candles for the trailing `minutes`.

    Each symbol's window advances only with its own data. A watermark is global across symbols, so
    the output table serves as the state instead.
    """
    table = chart_table(spark, target)

    def write_batch(batch_df: DataFrame, batch: str) -> None:
        table.upsert(
            compute_chart_changes(table.read(), batch_df, minutes),
            batch,
            remove="expired",
        )

    return [sink_micro_batches(source.stream(spark), write_batch, checkpoint, every)]


def stream_latest_insight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the predictions and return each symbol's latest close, prediction and volume."""
    target = replay(spark, PREDICTIONS, data_dir, start_latest_values)
    return latest_values_table(spark, target).read()


def stream_trailing_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the predictions and return each symbol's candles for the trailing hour."""
    return chart_table(spark, replay(spark, PREDICTIONS, data_dir, start_chart)).read()

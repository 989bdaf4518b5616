"""Event-time windows over the live trade feed, with state bounded by a watermark."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, window

from tickloom.functions.times import MINUTES_PER_DAY, add_minutes
from tickloom.operators.candles import trade_aggregates
from tickloom.operators.cleaning import filter_valid_trades
from tickloom.schemas import DOUBLE, LONG, STRING, TIMESTAMP, VALUE_FIELDS, schema
from tickloom.sources.feeds import Folder
from tickloom.sources.outputs import KeyedTable
from tickloom.sources.tables import TICKS, Table
from tickloom.streaming.replay import replay
from tickloom.streaming.runner import (
    LIVE_TRIGGER_INTERVAL,
    Job,
    sink_micro_batches,
    sink_to_folder,
)

LATENESS_MINUTES = 10
_DAYS_BEFORE_1970 = 1970 * 366

LIVE_BARS = Table(
    "live_bars", schema(symbol=STRING, ts=TIMESTAMP, **VALUE_FIELDS, n_ticks=LONG)
)
VWAP_WINDOWS_SCHEMA = schema(
    symbol=STRING, window_start=TIMESTAMP, n_ticks=LONG, volume=LONG, vwap=DOUBLE
)


def is_late(lateness: int) -> Column:
    """Return whether a tick arrived more than `lateness` minutes after its trade time."""
    return col("received_at") > add_minutes("ts", lateness)


def deduplicate_within_arrow_batches(ticks: DataFrame) -> DataFrame:
    """Deduplicate ticks by `tick_id` within each Arrow batch.

    Streaming deduplication has no map-side reduction, so all copies of a heavily duplicated tick
    would otherwise be shuffled to a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch["tick_id"].unique(), batch["tick_id"]))

    return ticks.mapInArrow(deduplicate_batches, ticks.schema)


def deduplicate_on_time_trades(
    ticks: DataFrame, minutes: int, lateness: int
) -> DataFrame:
    """Deduplicate valid, on-time trades and assign each to a tumbling window (`slot`) of `minutes`.

    `slot` replaces `ts` as the event-time column, so a trade is accepted while its window is open.
    A window closes once both the event times and arrival times of accepted trades are `lateness`
    past its end. Without the arrival-time condition, one future-dated tick would close windows
    early. Windows are shifted forward from the actual times by `_epoch_offset_minutes(minutes)`.
    """
    watermark_delay = f"{lateness} minutes"
    shifted_times = {
        column: add_minutes(column, _epoch_offset_minutes(minutes))
        for column in ("ts", "received_at")
    }
    on_time_trades = (
        filter_valid_trades(ticks).filter(~is_late(lateness)).withColumns(shifted_times)
    )
    # This empty stream only adds an arrival-time watermark; Spark uses the minimum of the two.
    arrival_watermark = (
        on_time_trades.selectExpr("received_at AS ts")
        .withWatermark("ts", watermark_delay)
        .filter("ts IS NULL")
    )
    return (
        deduplicate_within_arrow_batches(on_time_trades.drop("received_at"))
        .withWatermark("ts", watermark_delay)
        .unionByName(arrival_watermark, allowMissingColumns=True)
        .withColumn("slot", window("ts", f"{minutes} minutes"))
        .selectExpr(
            "slot", "tick_id", "symbol", "unix_micros(ts) AS ts", "price", "size"
        )
        .dropDuplicates(["tick_id", "slot"])
    )


def _epoch_offset_minutes(minutes: int) -> int:
    """Return a window-aligned offset in minutes that shifts year 1 past Spark's initial watermark (1970)."""
    return _DAYS_BEFORE_1970 * MINUTES_PER_DAY // minutes * minutes


def start_bar_building(
    spark: SparkSession,
    source: Folder,
    target: str,
    checkpoint: str,
    every: str | None = LIVE_TRIGGER_INTERVAL,
    minutes: int = 1,
    lateness: int = LATENESS_MINUTES,
) -> Job:
    """Append finalized bars to `<target>/bars` and late ticks to `<target>/late`."""
    ticks = source.stream_in_order(spark)
    bars = (
        deduplicate_on_time_trades(ticks, minutes, lateness)
        .groupBy("symbol", "slot")
        .agg(*trade_aggregates())
        .withColumn("ts", add_minutes("slot.start", -_epoch_offset_minutes(minutes)))
        .select(LIVE_BARS.columns.names)
    )
    late_ticks = ticks.filter(is_late(lateness))
    return [
        sink_to_folder(bars, f"{target}/bars", f"{checkpoint}/bars", every),
        sink_to_folder(late_ticks, f"{target}/late", f"{checkpoint}/late", every),
    ]


def vwap_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the VWAP table, with one row per symbol and window that has an accepted trade."""
    key = ["symbol", "window_start"]
    return KeyedTable(spark, path, VWAP_WINDOWS_SCHEMA, key, day_of="window_start")


def start_sliding_vwap(
    spark: SparkSession,
    source: Folder,
    target: str,
    checkpoint: str,
    every: str | None = LIVE_TRIGGER_INTERVAL,
    minutes: int = 15,
    step: int = 5,
    lateness: int = LATENESS_MINUTES,
) -> Job:
    """Upsert the volume-weighted average price (VWAP) of sliding windows, including open ones."""
    if minutes % step:
        raise ValueError(
            f"a window of {minutes} minutes is no multiple of its step of {step}"
        )
    windows = (
        deduplicate_on_time_trades(source.stream_in_order(spark), step, lateness)
        .groupBy("symbol", window("slot", f"{minutes} minutes", f"{step} minutes"))
        .agg(
            expr("count(*) AS n_ticks"),
            expr("sum(size) AS volume"),
            expr("sum(price * size) / sum(size) AS vwap"),
        )
        .withColumn(
            "window_start", add_minutes("window.start", -_epoch_offset_minutes(step))
        )
    )
    upsert = vwap_table(spark, target).upsert
    return [sink_micro_batches(windows, upsert, checkpoint, every, mode="update")]


def stream_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-minute bars finalized by the ten-minute event-time and arrival-time watermarks."""
    target = replay(spark, TICKS, data_dir, start_bar_building, order="received_at")
    return LIVE_BARS.read(spark, f"{target}/bars")


def stream_sliding_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's VWAP over 15-minute windows that slide every 5 minutes."""
    target = replay(spark, TICKS, data_dir, start_sliding_vwap, order="received_at")
    return vwap_table(spark, target).read()

"""Build bar tables from trades, vendor poll responses and downloaded history."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, explode, expr, lead

from tickloom.functions.times import (
    MICROS_PER_MINUTE,
    add_minutes,
    elapsed,
    floor_time,
    utc_date,
)
from tickloom.operators.candles import build_bars, resample
from tickloom.operators.cleaning import drop_incomplete, get_latest_versions, with_day
from tickloom.operators.ranking import top_per_group
from tickloom.operators.skew import lookup_join, apply_with_shared_shuffle
from tickloom.operators.symbols import get_latest_final_bars
from tickloom.schemas import BAR_VALUES
from tickloom.sources.outputs import save_by_day
from tickloom.sources.tables import BAR_HISTORY, TICKS, VENDOR_POLLS
from tickloom.storage import scratch_folder

TRAINING_PERIOD_DAYS = 6
CANDLE_MINUTES = (5, 15, 60, 1440)


def write_bars(
    spark: SparkSession, ticks_path: str, bars_path: str, minutes: int = 1
) -> DataFrame:
    """Build bars from all trades, including late ones, and write them to `bars_path` by UTC day."""
    return save_by_day(
        build_bars(TICKS.read(spark, ticks_path), minutes), bars_path
    ).drop("day")


def select_period(
    history: DataFrame,
    trading_days: int = TRAINING_PERIOD_DAYS,
    symbols: Sequence[str] | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Return the rows on each symbol's latest `trading_days` UTC dates, with a 1-based `days_back`.

    The `symbols`, `start` (inclusive) and `end` (exclusive) filters apply before days are ranked.
    """
    if symbols is not None:
        history = history.filter(col("symbol").isin(list(symbols)))
    if start is not None:
        history = history.filter(col("ts") >= start)
    if end is not None:
        history = history.filter(col("ts") < end)
    bars_with_day = with_day(history)
    symbol_days = bars_with_day.select("symbol", "day").distinct()
    latest_days = top_per_group(symbol_days, ["symbol"], [desc("day")], trading_days)
    return lookup_join(
        bars_with_day, latest_days, ["symbol", "day"], "inner"
    ).selectExpr("bar_id", "symbol", "ts", "position AS days_back", *BAR_VALUES)


def unpack_polls(polls: DataFrame) -> DataFrame:
    """Extract the latest complete version of each bar from the polls, with polling metadata."""

    def deduplicate_bars(df: DataFrame) -> DataFrame:
        deduped_per_poll = df.groupBy("symbol", "ts", "poll_id", "polled_at").agg(
            *[expr(f"max_by({name}, place) AS {name}") for name in BAR_VALUES],
            expr("bool_or(place = last_place) AS was_last"),
        )
        return deduped_per_poll.groupBy("symbol", "ts").agg(
            *[expr(f"max_by({name}, poll_id) AS {name}") for name in BAR_VALUES],
            expr("count(*) AS n_polls"),
            expr("min(polled_at) AS first_seen"),
            expr("bool_or(was_last) AS was_last"),
        )

    exploded_bars = polls.selectExpr(
        "* EXCEPT (bars)",
        "size(bars) - 1 AS last_place",
        "posexplode(bars) AS (place, bar)",
    ).selectExpr("* EXCEPT (bar)", "bar.*")
    complete_bars = drop_incomplete(exploded_bars).filter("ts IS NOT NULL")
    bar_keys = polls.select("symbol", explode("bars.ts"))
    return apply_with_shared_shuffle(
        complete_bars, ["symbol"], deduplicate_bars, sized_by=bar_keys
    )


def fill_gaps(history: DataFrame) -> DataFrame:
    """Return one row per minute between each symbol's first and last bar of each UTC day.

    Missing minutes get a forward-filled close and zero volume.
    """

    def forward_fill(df: DataFrame) -> DataFrame:
        next_ts = lead("ts").over(Window.partitionBy("symbol", "day").orderBy("ts"))
        return (
            drop_incomplete(get_latest_versions(df, ["symbol", "day", "ts"], "bar_id"))
            .withColumn("next_ts", next_ts)
            .withColumn("gap", elapsed("ts", "next_ts", MICROS_PER_MINUTE))
            .withColumn(
                "age_minutes", expr("explode(sequence(0, int(coalesce(gap, 1)) - 1))")
            )
            .select(
                "symbol",
                add_minutes("ts", "age_minutes").alias("ts"),
                "close",
                expr("IF(age_minutes = 0, volume, 0) AS volume"),
                expr("age_minutes > 0 AS is_filled"),
                "age_minutes",
            )
        )

    aligned_bars = history.withColumns(
        {"ts": floor_time("ts", 1), "day": utc_date("ts")}
    )
    return apply_with_shared_shuffle(aligned_bars, ["symbol", "day"], forward_fill)


def build_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-minute bars from raw trades."""
    return write_bars(spark, TICKS.path(data_dir), scratch_folder(spark, "bars"))


def load_history_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw history for each symbol's six latest trading days."""
    return select_period(BAR_HISTORY.load(spark, data_dir))


def latest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest complete historical bar, the cutover point for a live feed."""
    return get_latest_final_bars(BAR_HISTORY.load(spark, data_dir))


def recover_bars_from_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover bars and revisions from vendor poll responses, including unpublished ones."""
    return unpack_polls(VENDOR_POLLS.load(spark, data_dir))


def resample_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the history into 5-, 15-, 60- and 1,440-minute candles."""
    return resample(BAR_HISTORY.load(spark, data_dir), CANDLE_MINUTES)


def fill_minute_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each symbol's trading days onto a regular one-minute grid."""
    return fill_gaps(BAR_HISTORY.load(spark, data_dir))

"""Streaming jobs over live bars, whose duplicates and revisions can arrive arbitrarily late.

No watermark can bound that delay, so these jobs keep processed bars in day-partitioned tables
rather than in streaming state, and read back only the time range affected by each batch.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, expr, lit
from pyspark.sql.types import DataType

from tickloom.functions.times import add_minutes, utc_date
from tickloom.models.scoring import load_scorer
from tickloom.operators.candles import bar_aggregates
from tickloom.operators.cleaning import final_bars, get_latest_versions, with_day
from tickloom.operators.messages import is_live, extract_valid_bars
from tickloom.operators.skew import Transform, apply_with_shared_shuffle
from tickloom.operators.temporal import Touched
from tickloom.schemas import (
    BAR_KEY,
    BAR_KEY_BY_TIME,
    BAR_VALUES,
    DATE,
    DOUBLE,
    LONG,
    STRING,
    TIMESTAMP,
    VALUE_FIELDS,
    schema,
)
from tickloom.sources.feeds import Feed
from tickloom.sources.outputs import AppendTable, KeyedTable
from tickloom.sources.tables import BAR_HISTORY, BAR_MESSAGES, SAVED_MODELS
from tickloom.streaming.replay import replay
from tickloom.streaming.runner import (
    LIVE_TRIGGER_INTERVAL,
    Job,
    cached,
    fail_on_out_of_order,
    sink_micro_batches,
)

_LIVE_BAR_FIELDS = {
    "msg_id": LONG,
    "symbol": STRING,
    "ts": TIMESTAMP,
    **VALUE_FIELDS,
    "day": DATE,
}
DAILY_CANDLES_SCHEMA = schema(symbol=STRING, day=DATE, **VALUE_FIELDS, n_bars=LONG)
OUTCOMES_SCHEMA = schema(
    symbol=STRING,
    ts=TIMESTAMP,
    close=DOUBLE,
    predicted_price=DOUBLE,
    actual=DOUBLE,
    error=DOUBLE,
)


def _get_latest_bars(messages: DataFrame) -> DataFrame:
    bars = get_latest_versions(extract_valid_bars(messages), BAR_KEY_BY_TIME, "msg_id")
    return with_day(bars)


def _bar_table(spark: SparkSession, path: str, **extra_fields: DataType) -> KeyedTable:
    """Return a table that keeps each bar's row with the highest `msg_id`, regardless of write order."""
    table_schema = schema(**_LIVE_BAR_FIELDS, **extra_fields)
    return KeyedTable(
        spark, path, table_schema, BAR_KEY, version="msg_id", partition_by="day"
    )


def first_occurrences_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the table of distinct live bar versions, each with the ID of its first message."""
    return AppendTable(spark, path, schema(**_LIVE_BAR_FIELDS), partition_by="day")


def start_dropping_repeats(
    spark: SparkSession,
    source: Feed,
    target: str,
    checkpoint: str,
    every: str | None = LIVE_TRIGGER_INTERVAL,
) -> Job:
    """Deduplicate the feed, appending only the first occurrence of each bar version.

    The job fails if a live message arrives after a duplicate with a higher `msg_id` was appended.
    """
    table = first_occurrences_table(spark, target)
    dedup_key = [*BAR_KEY, *BAR_VALUES]

    def write_batch(messages: DataFrame, batch_name: str) -> None:
        first_occurrences = (
            extract_valid_bars(messages)
            .groupBy(dedup_key)
            .agg(F.min("msg_id").alias("msg_id"))
        )
        with cached(first_occurrences) as bars:
            existing_bars = (
                table.read()
                .filter(Touched.by(bars).span)
                .withColumnRenamed("msg_id", "kept_id")
            )
            fail_on_out_of_order(
                bars.filter(is_live())
                .join(existing_bars, dedup_key)
                .filter("msg_id < kept_id")
            )
            table.append(
                with_day(bars.join(existing_bars, dedup_key, "left_anti")), batch_name
            )

    return [
        sink_micro_batches(
            source.stream_in_order(spark), write_batch, checkpoint, every
        )
    ]


def merged_history_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of merged historical and live bars. Training can use `path` as its history."""
    return _bar_table(spark, path, origin=STRING)


def start_history_merge(
    spark: SparkSession,
    source: Feed,
    target: str,
    checkpoint: str,
    every: str | None = LIVE_TRIGGER_INTERVAL,
    *,
    history: DataFrame,
) -> Job:
    """Upsert live bars into a table that is seeded once with the final bars of `history`.

    `origin` is 'history' for an unmodified bar, 'updated' if a message replaced it, and 'inserted'
    for a bar that appears only in messages.
    """
    table = merged_history_table(spark, target)
    if not table.exists():
        seed_bars = apply_with_shared_shuffle(
            history, ["symbol"], final_bars
        ).withColumns(
            {
                "msg_id": lit(None).cast("long"),
                "day": utc_date("ts"),
                "origin": lit("history"),
            }
        )
        table.upsert(seed_bars, "history")

    def write_batch(messages: DataFrame, batch_name: str) -> None:
        with cached(_get_latest_bars(messages)) as bars:
            existing_bars = table.read(
                Touched.by(bars).span, needed=bars.select(*BAR_KEY)
            )
            joined_bars = bars.join(
                existing_bars.select(*BAR_KEY, "origin"), list(BAR_KEY), "left"
            )
            origin = expr("IF(origin IN ('history', 'updated'), 'updated', 'inserted')")
            table.upsert(joined_bars.withColumn("origin", origin), batch_name)

    return [sink_micro_batches(source.stream(spark), write_batch, checkpoint, every)]


def daily_candles_table(spark: SparkSession, target: str) -> KeyedTable:
    """Return the candles table, with one row per symbol and UTC day."""
    key = ["symbol", "day"]
    return KeyedTable(
        spark, f"{target}/candles", DAILY_CANDLES_SCHEMA, key, partition_by="day"
    )


def start_daily_candles(
    spark: SparkSession,
    source: Feed,
    target: str,
    checkpoint: str,
    every: str | None = LIVE_TRIGGER_INTERVAL,
) -> Job:
    """Upsert each symbol's daily candles as bars arrive.

    A revision can lower the high, so affected candles are recomputed from `<target>/bars`.
    """
    bar_table = _bar_table(spark, f"{target}/bars")
    candles = daily_candles_table(spark, target)

    def write_batch(messages: DataFrame, batch_name: str) -> None:
        with cached(_get_latest_bars(messages)) as bars:
            bar_table.upsert(bars, batch_name)
            affected_day_bars = bar_table.read(
                Touched.by(bars).days, needed=bars.select("symbol", "day")
            )
            candles.upsert(
                affected_day_bars.groupBy("symbol", "day").agg(*bar_aggregates()),
                batch_name,
            )

    return [sink_micro_batches(source.stream(spark), write_batch, checkpoint, every)]


def outcomes_table(spark: SparkSession, target: str) -> KeyedTable:
    """Return the outcomes table, with one row per live bar whose next-minute bar has arrived."""
    return KeyedTable(
        spark, f"{target}/outcomes", OUTCOMES_SCHEMA, BAR_KEY, day_of="ts"
    )


def join_next_minute(scored_bars: DataFrame) -> DataFrame:
    """Inner join each bar to its symbol's bar exactly one minute later, adding `actual` and `error`."""
    next_closes = scored_bars.select(
        "symbol", add_minutes("ts", -1).alias("ts"), expr("close AS actual")
    )
    return scored_bars.join(next_closes, list(BAR_KEY)).withColumn(
        "error", expr("predicted_price - actual")
    )


def start_outcomes(
    spark: SparkSession,
    source: Feed,
    target: str,
    checkpoint: str,
    every: str | None = LIVE_TRIGGER_INTERVAL,
    *,
    score: Transform,
) -> Job:
    """Join each prediction to the next minute's close, upserting when either arrives or is revised."""
    bar_table = _bar_table(spark, f"{target}/bars", predicted_price=DOUBLE)
    outcomes = outcomes_table(spark, target)

    def write_batch(messages: DataFrame, batch_name: str) -> None:
        with cached(_get_latest_bars(messages)) as bars:
            bar_table.upsert(score(bars), batch_name)
            timestamps = array(*[add_minutes("ts", offset) for offset in (-1, 0, 1)])
            lookup_keys = bars.select("symbol", explode(timestamps).alias("ts"))
            adjacent_bars = bar_table.read(
                Touched.by(lookup_keys).span, needed=lookup_keys
            )
            outcomes.upsert(join_next_minute(adjacent_bars), batch_name)

    return [sink_micro_batches(source.stream(spark), write_batch, checkpoint, every)]


def stream_drop_repeated_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's bars with duplicates removed and revisions retained."""
    target = replay(
        spark, BAR_MESSAGES, data_dir, start_dropping_repeats, order="msg_id"
    )
    return first_occurrences_table(spark, target).read().drop("day")


def merge_live_bars_into_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the topic's bars into the history and return the latest version of each bar."""
    start_job = partial(start_history_merge, history=BAR_HISTORY.load(spark, data_dir))
    target = replay(
        spark, BAR_MESSAGES, data_dir, start_job, order="msg_id", min_parts=3
    )
    merged_history = merged_history_table(spark, target).read()
    return merged_history.select(*BAR_KEY, *BAR_VALUES, "origin", "msg_id")


def stream_daily_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's daily candles, built from the topic's latest bar versions."""
    target = replay(spark, BAR_MESSAGES, data_dir, start_daily_candles)
    return daily_candles_table(spark, target).read()


def stream_prediction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each live bar's prediction with the next minute's actual close."""
    start_job = partial(
        start_outcomes, score=load_scorer(spark, SAVED_MODELS.path(data_dir))
    )
    return outcomes_table(
        spark, replay(spark, BAR_MESSAGES, data_dir, start_job)
    ).read()

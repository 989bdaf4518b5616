"""Sessionize messages by inactivity gap to track when each symbol's producer was running.

`session_window` would not emit sessions that are still open and would merge all of a symbol's
messages in one task. Instead, each batch is pre-aggregated into one partial session per symbol and
gap-sized time bucket, and these are merged with any stored sessions within the gap.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    lit,
    timestamp_micros,
    unix_micros,
)

from tickloom.functions.times import add_minutes, floor_time
from tickloom.operators.messages import with_default_symbol
from tickloom.schemas import LONG, STRING, TIMESTAMP, schema
from tickloom.sources.feeds import Feed
from tickloom.sources.outputs import KeyedTable
from tickloom.sources.tables import BAR_MESSAGES
from tickloom.streaming.replay import replay
from tickloom.streaming.runner import LIVE_TRIGGER_INTERVAL, Job, sink_micro_batches

SESSIONS_SCHEMA = schema(
    symbol=STRING,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    n_messages=LONG,
    n_bytes=LONG,
)


def sessions_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the sessions table, keyed by symbol and session start time."""
    return KeyedTable(
        spark, path, SESSIONS_SCHEMA, ["symbol", "started_at"], day_of="started_at"
    )


def compute_session_changes(
    stored_sessions: DataFrame, messages: DataFrame, gap_minutes: int
) -> DataFrame:
    """Merge `messages` into the stored sessions and return the rows to upsert or delete.

    Stored sessions that were merged into an earlier session are flagged as `absorbed` for deletion.
    """
    partial_sessions = (
        with_default_symbol(messages)
        .groupBy("symbol", floor_time("received_at", gap_minutes))
        .agg(
            expr("min(received_at) AS started_at"),
            expr("max(received_at) AS ended_at"),
            expr("count(*) AS n_messages"),
            expr("coalesce(sum(length(payload)), 0) AS n_bytes"),
        )
        .selectExpr(*SESSIONS_SCHEMA.names, "true AS is_new")
    )
    ordered_window = Window.partitionBy("symbol").orderBy("started_at", "is_new")
    session_expiry = F.max(add_minutes("ended_at", gap_minutes))
    sessionized = (
        partial_sessions.unionByName(stored_sessions.withColumn("is_new", lit(False)))
        .withColumn(
            "reach",
            session_expiry.over(
                ordered_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .withColumn("opens", expr("reach IS NULL OR started_at > reach"))
        .withColumn("session", count_if("opens").over(ordered_window))
    )
    merged_sessions = sessionized.groupBy("symbol", "session").agg(
        expr("min(started_at) AS started_at"),
        expr("max(ended_at) AS ended_at"),
        expr("sum(n_messages) AS n_messages"),
        expr("sum(n_bytes) AS n_bytes"),
    )
    superseded_sessions = sessionized.filter("NOT is_new AND NOT opens")
    return merged_sessions.selectExpr(
        *SESSIONS_SCHEMA.names, "false AS absorbed"
    ).unionByName(
        superseded_sessions.selectExpr(*SESSIONS_SCHEMA.names, "true AS absorbed")
    )


def start_sessions(
    spark: SparkSession,
    source: Feed,
    target: str,
    checkpoint: str,
    every: str | None = LIVE_TRIGGER_INTERVAL,
    gap_minutes: int = 5,
) -> Job:
    """Upsert sessions, including open ones. A gap of exactly `gap_minutes` does not end a session."""
    table = sessions_table(spark, target)

    def write_batch(messages: DataFrame, batch_name: str) -> None:
        lookback_start = unix_micros(F.min(add_minutes("received_at", -gap_minutes)))
        cutoff_micros = lit(messages.select(lookback_start).first()[0]).cast("long")
        # A session's end time never decreases, so this filter is safe for all its versions.
        stored_sessions = table.read(col("ended_at") >= timestamp_micros(cutoff_micros))
        changes = compute_session_changes(stored_sessions, messages, gap_minutes)
        table.upsert(changes, batch_name, remove="absorbed")

    return [sink_micro_batches(source.stream(spark), write_batch, checkpoint, every)]


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's message sessions, split at gaps longer than five minutes."""
    target = replay(spark, BAR_MESSAGES, data_dir, start_sessions, order="received_at")
    return sessions_table(spark, target).read()

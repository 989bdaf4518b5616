"""Producers that publish polled bars and backfill a topic from the bar history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, expr, xxhash64

from tickloom.functions.numbers import is_finite
from tickloom.models.dataset import to_load_ordered_series
from tickloom.operators.cleaning import drop_incomplete
from tickloom.operators.messages import encode_bars, inspect_encoded_messages
from tickloom.schemas import (
    BAR_KEY,
    BAR_VALUES,
    LONG,
    STRING,
    TIMESTAMP,
    VALUE_FIELDS,
    extend_schema,
    schema,
)
from tickloom.sources.feeds import Folder, Target
from tickloom.sources.outputs import AppendTable
from tickloom.sources.tables import BAR_HISTORY, BAR_MESSAGES, VENDOR_POLLS, Table
from tickloom.storage import scratch_folder
from tickloom.streaming.runner import (
    LIVE_TRIGGER_INTERVAL,
    Job,
    cached,
    sink_micro_batches,
    await_termination,
)

INCOMPLETE_POLLS_SCHEMA = schema(
    poll_id=LONG, symbol=STRING, polled_at=TIMESTAMP, ts=TIMESTAMP, **VALUE_FIELDS
)
BACKFILLED_MESSAGES = Table(
    "backfilled_messages", extend_schema(BAR_MESSAGES.columns, position=LONG)
)

_SIGN_BIT = -(2**63)


def extract_last_polled_bars(polls: DataFrame) -> DataFrame:
    """Return the last bar of each non-empty poll, with a `complete` flag."""
    last_bars = polls.filter("size(bars) > 0").selectExpr(
        "poll_id", "symbol", "polled_at", "element_at(bars, -1) AS bar"
    )
    is_complete = expr("ts IS NOT NULL") & is_finite(*BAR_VALUES)
    return last_bars.selectExpr("* EXCEPT (bar)", "bar.*").withColumn(
        "complete", is_complete
    )


def start_publishing(
    spark: SparkSession,
    polls: Folder,
    target: Target,
    incomplete_path: str,
    checkpoint: str,
    every: str | None = LIVE_TRIGGER_INTERVAL,
) -> Job:
    """Publish the latest bar of each poll, without deduplicating across polls.

    Polls whose latest bar is incomplete are quarantined in `incomplete_path`.
    """
    incomplete_table = AppendTable(spark, incomplete_path, INCOMPLETE_POLLS_SCHEMA)

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        with cached(extract_last_polled_bars(batch_df)) as bars:
            incomplete_table.append(bars.filter("NOT complete"), batch_name)
            target.send(
                encode_bars(bars.filter("complete"), "poll_id", "polled_at"), batch_name
            )

    return [sink_micro_batches(polls.stream(spark), write_batch, checkpoint, every)]


def send_history(bars: DataFrame, target: Target, *extra_columns: str) -> None:
    """Send complete historical bars as a single batch. This is idempotent for folder targets.

    Each message ID is the `bar_id` with its sign bit flipped. These IDs preserve order, cannot
    collide with poll IDs in a shared folder, and sort before all live message IDs.
    """
    row_hash = xxhash64("bar_id", *BAR_KEY, *BAR_VALUES)
    n_bars, digest = bars.select(count("*"), F.hex(bit_xor(row_hash))).first()
    bars_with_id = bars.withColumn("msg_id", col("bar_id").bitwiseXOR(_SIGN_BIT))
    target.send(
        encode_bars(bars_with_id, "msg_id", "ts", *extra_columns),
        f"history-{n_bars}-{digest}",
    )


def backfill(history: DataFrame, target: Target) -> None:
    """Send each complete bar as a message. Folder targets also get its per-symbol `position`."""
    send_history(
        to_load_ordered_series(drop_incomplete(history)).numbered().rows(),
        target,
        "position",
    )


def publish_polled_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the vendor polls and return the JSON messages read back from the target."""
    work_dir = scratch_folder(spark, "publishing")
    polls = Folder.recorded(VENDOR_POLLS, data_dir)
    topic = Folder(f"{work_dir}/topic")
    await_termination(
        start_publishing(
            spark,
            polls,
            topic,
            f"{work_dir}/incomplete",
            f"{work_dir}/checkpoint",
            None,
        )
    )
    return inspect_encoded_messages(topic.read(spark)).selectExpr(
        "msg_id AS poll_id", "symbol", "ts_text", *BAR_VALUES, "payload"
    )


def backfill_bar_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the full bar history and return the messages read back from the target."""
    topic = Folder(scratch_folder(spark, "topic"), BACKFILLED_MESSAGES)
    backfill(BAR_HISTORY.load(spark, data_dir), topic)
    return inspect_encoded_messages(topic.read(spark)).selectExpr(
        f"msg_id ^ {_SIGN_BIT}L AS bar_id", "symbol", "position", "ts_text", "payload"
    )

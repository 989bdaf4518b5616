"""Price alerts: each rule fires once, on the first live bar that reaches its threshold."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, trim

from tickloom.functions.numbers import is_finite
from tickloom.functions.text import ascii_lower
from tickloom.functions.times import floor_time
from tickloom.operators.messages import is_live, extract_valid_bars
from tickloom.operators.ranking import top_per_group
from tickloom.operators.series import RunningAggregate, Series
from tickloom.operators.skew import lookup_join
from tickloom.schemas import BAR_KEY_BY_TIME, DOUBLE, LONG, STRING, TIMESTAMP, schema
from tickloom.sources.feeds import Feed
from tickloom.sources.outputs import AppendTable, save_table
from tickloom.sources.tables import ALERT_RULES, BAR_MESSAGES
from tickloom.storage import materialize
from tickloom.streaming.replay import replay
from tickloom.streaming.runner import (
    LIVE_TRIGGER_INTERVAL,
    Job,
    fail_on_out_of_order,
    sink_micro_batches,
)

ALERTS_SCHEMA = schema(
    rule_id=LONG,
    symbol=STRING,
    threshold=DOUBLE,
    msg_id=LONG,
    ts=TIMESTAMP,
    close=DOUBLE,
)


def alerts_table(spark: SparkSession, target: str) -> AppendTable:
    """Return the alerts table, with one row per fired rule."""
    return AppendTable(spark, f"{target}/alerts", ALERTS_SCHEMA)


def split_rules(rules: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rules into valid ones (`side` parsed into `is_above`) and unchanged invalid ones."""
    side = ascii_lower(trim("side"))
    is_valid = coalesce(
        side.isin("above", "below") & is_finite("threshold"), lit(False)
    )
    valid_rules = (
        rules.filter(is_valid).withColumn("is_above", side == "above").drop("side")
    )
    return valid_rules, rules.filter(~is_valid)


def find_new_extremes(bars: DataFrame) -> DataFrame:
    """Return the messages that set a new running maximum or minimum close for their bar.

    No other message can be the first to reach a threshold. Closes are deduplicated per bar, so
    resending a bar does not lengthen its series.
    """
    distinct_closes = bars.groupBy(*BAR_KEY_BY_TIME, "close").agg(
        F.min("msg_id").alias("msg_id")
    )
    return (
        Series.of(materialize(distinct_closes), BAR_KEY_BY_TIME, ["msg_id"])
        .running(
            highest=RunningAggregate("max", "close"),
            lowest=RunningAggregate("min", "close"),
        )
        .rows()
        .filter("close IN (highest, lowest)")
        .select("symbol", floor_time("ts", 60).alias("hour"), "ts", "msg_id", "close")
    )


def find_first_matches(rules: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return each rule's match with the lowest `msg_id` among quotes from `find_new_extremes`.

    Rules are first joined to hourly aggregates to avoid joining them to every quote of their
    symbol. If an hour lies entirely within a rule's validity interval and its high or low reaches
    the threshold, that message's ID is an upper bound on the first match. Only the few hours whose
    first message ID is within that bound are then searched at the quote level.
    """
    hourly_stats = quotes.groupBy("symbol", "hour").agg(
        expr("min(msg_id) AS first_id"),
        expr("min(ts) AS first_ts"),
        expr("max(ts) AS last_ts"),
        expr("max(close) AS high"),
        expr("min(close) AS low"),
        expr("max_by(msg_id, close) AS high_id"),
        expr("min_by(msg_id, close) AS low_id"),
    )

    def build_validity_filter(start_col: str, end_col: str) -> str:
        return (
            f"{start_col} >= valid_from AND (valid_to IS NULL OR {end_col} < valid_to)"
        )

    upper_bound_expr = f"min(IF({build_validity_filter('first_ts', 'last_ts')}, IF(is_above, high_id, low_id), NULL))"
    candidate_hours = (
        lookup_join(rules, hourly_stats, ["symbol"], "inner")
        .filter(build_validity_filter("last_ts", "first_ts"))
        .filter("IF(is_above, high >= threshold, low <= threshold)")
        .withColumn(
            "proven_by", expr(upper_bound_expr).over(Window.partitionBy("rule_id"))
        )
        .filter("proven_by IS NULL OR first_id <= proven_by")
        .select(*rules.columns, "hour")
    )
    matches = (
        lookup_join(candidate_hours, quotes, ["symbol", "hour"], "inner")
        .filter(build_validity_filter("ts", "ts"))
        .filter("IF(is_above, close >= threshold, close <= threshold)")
    )
    return top_per_group(matches, ["rule_id"], ["msg_id"], 1).select(
        ALERTS_SCHEMA.names
    )


def start_alerts(
    spark: SparkSession,
    source: Feed,
    target: str,
    checkpoint: str,
    every: str | None = LIVE_TRIGGER_INTERVAL,
    *,
    rules: DataFrame,
) -> Job:
    """Start a stream that appends alerts to `<target>/alerts`, at most once per rule.

    Rules are read once at startup, and invalid ones are written to `<target>/invalid_rules`. The
    job fails if a live message arrives after a later message for the same symbol has fired a rule.
    """
    valid_rules, invalid_rules = split_rules(rules)
    save_table(invalid_rules, f"{target}/invalid_rules")
    valid_rules, alerts = materialize(valid_rules), alerts_table(spark, target)

    def write_batch(messages: DataFrame, batch: str) -> None:
        if alerts.holds(batch):
            return
        fired_alerts = alerts.read()
        quotes = materialize(find_new_extremes(extract_valid_bars(messages)))
        first_msg_ids = (
            quotes.filter(is_live())
            .groupBy("symbol")
            .agg(F.min("msg_id").alias("first_id"))
        )
        fail_on_out_of_order(
            first_msg_ids.join(fired_alerts, "symbol").filter("first_id < msg_id")
        )
        pending_rules = valid_rules.join(
            fired_alerts.select("rule_id"), "rule_id", "left_anti"
        )
        alerts.append(find_first_matches(pending_rules, quotes), batch)

    return [
        sink_micro_batches(
            source.stream_in_order(spark), write_batch, checkpoint, every
        )
    ]


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the bar messages and return each fired rule with the message that triggered it."""
    start_job = partial(start_alerts, rules=ALERT_RULES.load(spark, data_dir))
    return alerts_table(
        spark, replay(spark, BAR_MESSAGES, data_dir, start_job, "msg_id")
    ).read()

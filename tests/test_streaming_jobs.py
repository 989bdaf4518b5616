"""Tests for the operational guarantees of the streaming jobs. Invalid payloads are synthetic."""

import json

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from tests import brute_force as plain
from tests.support import (
    NAN,
    assert_same_rows,
    at,
    bar,
    append_parquet_file,
    make_df,
    make_message,
    model,
    make_poll,
    read_rows,
    to_dicts,
    settings,
    make_tick,
    to_sorted_tuples,
    wire_time,
)
from tickloom import session
from tickloom.models.scoring import load_scorer
from tickloom.plans import training
from tickloom.schemas import BAR_VALUES, PRICES
from tickloom.sources.feeds import (
    Folder,
    KafkaTopic,
    from_kafka_records,
    resolve_feed,
    to_kafka_records,
)
from tickloom.sources.tables import (
    ALERT_RULES,
    BAR_HISTORY,
    BAR_MESSAGES,
    SAVED_MODELS,
    TICKS,
    VENDOR_POLLS,
    read_store,
)
from tickloom.streaming import (
    alerts,
    model_updates,
    publishing,
    revisions,
    scheduled_run,
    trades,
)
from tickloom.streaming.runner import sink_micro_batches, await_termination


def expected_published_bars(data_dir):
    last_bars = [
        (poll, poll["bars"][-1])
        for poll in read_rows(VENDOR_POLLS, data_dir)
        if poll["bars"]
    ]
    return [
        poll | last_bar
        for poll, last_bar in last_bars
        if plain.is_complete(last_bar) and last_bar["ts"]
    ]


def wire_fields(row):
    return [
        ("timestamp", wire_time(row["ts"])),
        *[(name, row[name]) for name in BAR_VALUES],
    ]


def test_each_poll_publishes_its_last_bar(spark, data_dir):
    result = to_dicts(
        publishing.publish_polled_bars(spark, data_dir).orderBy("poll_id")
    )
    expected_rows = sorted(
        expected_published_bars(data_dir), key=lambda row: row["poll_id"]
    )
    for actual, expected in zip(result, expected_rows, strict=True):
        assert list(json.loads(actual.pop("payload")).items()) == wire_fields(expected)
        assert actual.pop("ts_text") == wire_time(expected["ts"])
        assert actual.items() <= expected.items()


def test_backfill_publishes_every_complete_bar_in_order(spark, data_dir):
    result = publishing.backfill_bar_messages(spark, data_dir).orderBy(
        "symbol", "position"
    )
    bars = filter(plain.is_complete, read_rows(BAR_HISTORY, data_dir))
    expected_rows = sorted(
        bars, key=lambda row: (row["symbol"], row["ts"], row["bar_id"])
    )
    symbol_offsets = {}
    for i, (actual, expected) in enumerate(
        zip(to_dicts(result), expected_rows, strict=True)
    ):
        assert (actual["bar_id"], actual["ts_text"]) == (
            expected["bar_id"],
            wire_time(expected["ts"]),
        )
        assert (
            actual["position"]
            == i - symbol_offsets.setdefault(expected["symbol"], i) + 1
        )
        assert list(json.loads(actual["payload"]).items()) == wire_fields(expected)


def test_backfilled_and_published_messages_have_unique_ids_in_shared_feed(spark, paths):
    polls, topic, incomplete, checkpoint = paths(
        "polls", "topic", "incomplete", "checkpoint"
    )
    for _ in range(2):
        publishing.backfill(
            make_df(spark, BAR_HISTORY, [bar(1, 0), bar(2, 0.5)]), Folder(topic)
        )
    source = Folder(
        append_parquet_file(polls, VENDOR_POLLS, [make_poll(1, bar(0, 1))]),
        VENDOR_POLLS,
    )
    job = publishing.start_publishing(
        spark, source, Folder(topic), incomplete, checkpoint, None
    )
    await_termination(job)
    ids, timestamps = zip(
        *to_sorted_tuples(Folder(topic).read(spark), "msg_id", "received_at")
    )
    assert timestamps == (at(0), at(0.5), at(1)) and len(set(ids)) == 3


def test_scheduled_run_scores_downcast_bars_with_newly_trained_model(spark, data_dir):
    train, _ = plain.pooled_split(
        plain.labelled_by_symbol(read_rows(BAR_HISTORY, data_dir))
    )
    fitted, expected = plain.least_squares(train), []
    for published_bar in expected_published_bars(data_dir):
        downcast_bar = published_bar | {
            name: float(np.float32(published_bar[name])) for name in PRICES
        }
        if published_bar["volume"] < 2**31:
            expected.append(
                {name: downcast_bar[name] for name in ("poll_id", "symbol", "close")}
                | {"ts": published_bar["ts"].replace(microsecond=0)}
                | {"predicted_price": plain.predict(fitted, downcast_bar)}
            )
    assert_same_rows(scheduled_run.publish_train_and_score(spark, data_dir), expected)


def test_failed_stage_aborts_run_and_rerun_is_idempotent(spark, paths):
    polls, history, work_dir = paths("polls", "history", "work")
    append_parquet_file(
        polls,
        VENDOR_POLLS,
        [
            make_poll(1, bar(0, 0)),
            make_poll(2, bar(0, 0), bar(0, 1, NAN)),
            make_poll(3),
        ],
    )
    with pytest.raises(FileNotFoundError, match="history"):
        scheduled_run.run_all(spark, polls, history, work_dir)

    append_parquet_file(history, BAR_HISTORY, [])
    with pytest.raises(ValueError, match="no rows to train on"):
        scheduled_run.run_all(spark, polls, history, work_dir)
    assert read_store(spark, f"{work_dir}/store").isEmpty()

    append_parquet_file(history, BAR_HISTORY, [bar(i, i, 10.0 + i) for i in range(10)])
    scheduled_run.run_all(spark, polls, history, work_dir)
    append_parquet_file(polls, VENDOR_POLLS, [make_poll(4, bar(0, 0))])
    assert to_sorted_tuples(
        scheduled_run.run_all(spark, polls, history, work_dir), "pred_id"
    ) == [(1,), (4,)]
    assert to_sorted_tuples(
        spark.read.parquet(f"{work_dir}/incomplete"), "poll_id"
    ) == [(2,)]


def test_rejects_feed_missing_required_column(spark, paths):
    (topic,) = paths("topic")
    make_df(spark, BAR_MESSAGES, [make_message(1, 0)]).drop("payload").write.parquet(
        topic
    )
    with pytest.raises(ValueError, match="lacks required columns: payload"):
        Folder(topic).stream(spark)


def test_ticks_before_unix_epoch_are_aggregated(spark, paths):
    feed, bars, vwap, bars_checkpoint, vwap_checkpoint = paths(
        "feed", "bars", "vwap", "first", "second"
    )
    pre_epoch_minute = -80 * 365 * 1440
    source = Folder(
        append_parquet_file(
            feed,
            TICKS,
            [make_tick(1, pre_epoch_minute), make_tick(2, pre_epoch_minute + 11)],
        ),
        TICKS,
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        await_termination(
            trades.start_bar_building(spark, source, bars, bars_checkpoint, None)
        )
        await_termination(
            trades.start_sliding_vwap(spark, source, vwap, vwap_checkpoint, None)
        )
    assert to_sorted_tuples(trades.LIVE_BARS.read(spark, f"{bars}/bars"), "ts") == [
        (at(pre_epoch_minute),)
    ]
    assert to_sorted_tuples(
        trades.vwap_table(spark, vwap).read(), "window_start", "n_ticks"
    ) == [
        (at(pre_epoch_minute + minute), 1 + (minute == 0))
        for minute in range(-10, 15, 5)
    ]


def test_closed_window_state_is_evicted_and_late_ticks_are_quarantined(spark, paths):
    feed, target, checkpoint = paths("feed", "target", "checkpoint")
    batches = [
        [make_tick(1, 0, 5.0), make_tick(2, 10.9)],
        [make_tick(3, 0.9, 6.0, delay=10), make_tick(4, 11)],
    ]
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        for ticks in [*batches, [make_tick(5, 0.5, 99.0, delay=11)]]:
            source = Folder(append_parquet_file(feed, TICKS, ticks), TICKS)
            job = trades.start_bar_building(spark, source, target, checkpoint, None)
            await_termination(job)
    bars = trades.LIVE_BARS.read(spark, f"{target}/bars")
    assert to_sorted_tuples(bars, "ts", "open", "high", "n_ticks") == [
        (at(0), 5.0, 6.0, 2)
    ]
    assert to_sorted_tuples(TICKS.read(spark, f"{target}/late"), "tick_id") == [(5,)]
    assert [state.numRowsTotal for state in job[0].lastProgress.stateOperators] == [
        2,
        2,
    ]


def test_future_dated_tick_does_not_close_windows_early(spark, paths):
    feed, target, checkpoint = paths("feed", "target", "checkpoint")
    batches = [
        [make_tick(1, 0), make_tick(2, 600, delay=-599)],
        [make_tick(3, 0.5, delay=2)],
        [make_tick(4, 11)],
    ]
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        for ticks in batches:
            source = Folder(append_parquet_file(feed, TICKS, ticks), TICKS)
            await_termination(
                trades.start_bar_building(spark, source, target, checkpoint, None)
            )
    assert to_sorted_tuples(
        trades.LIVE_BARS.read(spark, f"{target}/bars"), "ts", "n_ticks"
    ) == [(at(0), 2)]


def test_ticks_are_deduplicated_before_shuffle(spark):
    ticks = make_df(spark, TICKS, [make_tick(1, 0), make_tick(2, 1)] * 500).coalesce(1)
    assert to_sorted_tuples(
        trades.deduplicate_within_arrow_batches(ticks), "tick_id", "ts"
    ) == [(1, at(0)), (2, at(1))]


def test_invalid_rules_are_quarantined(spark, paths):
    topic, target, checkpoint = paths("topic", "target", "checkpoint")
    rule = {"symbol": "A", "side": " ABOVE", "threshold": 10.0, "valid_from": at(0)}
    overrides = [
        {},
        {"side": "cross"},
        {"side": None},
        {"threshold": NAN},
        {"valid_to": at(0)},
    ]
    rules = make_df(
        spark,
        ALERT_RULES,
        [{"rule_id": i, **rule, **override} for i, override in enumerate(overrides)],
    )
    source = Folder(append_parquet_file(topic, BAR_MESSAGES, [make_message(1, 0)]))
    await_termination(
        alerts.start_alerts(spark, source, target, checkpoint, None, rules=rules)
    )
    assert to_sorted_tuples(alerts.alerts_table(spark, target).read(), "rule_id") == [
        (0,)
    ]
    invalid_df = ALERT_RULES.read(spark, f"{target}/invalid_rules")
    assert to_sorted_tuples(invalid_df, "rule_id") == [(1,), (2,), (3,)]


def test_training_can_read_merged_history(spark, paths):
    topic, target, checkpoint, model_path = paths(
        "topic", "target", "checkpoint", "model"
    )
    history = make_df(spark, BAR_HISTORY, [bar(i, i, 10.0 + i) for i in range(6)])
    live_messages = [make_message(i, i, 10.0 + i) for i in range(4, 11)]
    source = Folder(append_parquet_file(topic, BAR_MESSAGES, live_messages))
    job = revisions.start_history_merge(
        spark, source, target, checkpoint, None, history=history
    )
    await_termination(job)
    fitted = training.train_pooled_model(spark, target, model_path)
    assert to_sorted_tuples(fitted, "n_train", "n_test") == [(8, 2)]


def test_one_message_upserts_one_candle_even_without_broadcasts(
    spark, paths, as_if_huge
):
    topic, target, checkpoint = paths("topic", "target", "checkpoint")
    initial_batch = [make_message(n, 0, symbol=f"S{n}") for n in range(9)]
    for batch in (initial_batch, [make_message(9, 1, symbol="S0")]):
        source = Folder(append_parquet_file(topic, BAR_MESSAGES, batch))
        await_termination(
            revisions.start_daily_candles(spark, source, target, checkpoint, None)
        )
    upserted_df = spark.read.parquet(f"{target}/candles").filter("_commit = 2")
    assert to_sorted_tuples(upserted_df, "symbol", "n_bars") == [("S0", 2)]


def test_scoring_can_load_serving_table(spark, paths):
    model_feed, serving, checkpoint = paths("loads", "serving", "checkpoint")
    for saved_model in (model(2, intercept=2.0), model(1, intercept=1.0)):
        source = Folder(
            append_parquet_file(model_feed, SAVED_MODELS, [saved_model]), SAVED_MODELS
        )
        await_termination(
            model_updates.start_deployment(spark, source, serving, checkpoint, None)
        )
    scored_df = load_scorer(spark, serving)(make_df(spark, BAR_HISTORY, [bar(1, 0)]))
    assert to_sorted_tuples(scored_df, "predicted_price") == [(12.0,)]


def test_query_failure_stops_other_queries_in_job(spark, paths):
    topic, healthy_checkpoint, failing_checkpoint = paths("topic", "first", "second")
    stream = Folder(
        append_parquet_file(topic, BAR_MESSAGES, [make_message(1, 0)])
    ).stream(spark)
    healthy_query = sink_micro_batches(
        stream, lambda df, batch_id: None, healthy_checkpoint, "1 second"
    )
    failing_query = sink_micro_batches(
        stream, lambda df, batch_id: 1 / 0, failing_checkpoint, "1 second"
    )
    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        await_termination([healthy_query, failing_query])
    assert not healthy_query.isActive


def test_messages_round_trip_through_kafka_records(spark):
    messages = make_df(
        spark, BAR_MESSAGES, [make_message(1, 0), make_message(2, 1, symbol=None)]
    )
    kafka_df = to_kafka_records(messages).selectExpr(
        "*",
        "int(key IS NULL) AS partition",
        "7L AS offset",
        "current_timestamp() AS timestamp",
    )
    received_df = from_kafka_records(kafka_df)
    assert received_df.dtypes == messages.dtypes
    assert to_sorted_tuples(received_df, "symbol", "payload") == to_sorted_tuples(
        messages, "symbol", "payload"
    )
    assert received_df.select("msg_id").distinct().count() == 2
    assert resolve_feed("kafka://a:9092,b:9092/bars") == KafkaTopic(
        "a:9092,b:9092", "bars"
    )


def test_kafka_options_limit_batch_size_and_use_default_parallelism_unless_overridden(
    spark,
):
    with settings(spark, {session.BATCH_BYTES_CONF: "128000"}):
        options = KafkaTopic("a:9092", "bars").read_options(spark)
    assert options["maxOffsetsPerTrigger"] == "1000"
    assert options["minPartitions"] == str(spark.sparkContext.defaultParallelism)
    assert (
        resolve_feed("kafka://a/b?minPartitions=3").read_options(spark)["minPartitions"]
        == "3"
    )


def test_scheduled_run_uses_provided_feed(spark, paths):
    polls, history, work_dir, topic = paths("polls", "history", "work", "elsewhere")
    append_parquet_file(polls, VENDOR_POLLS, [make_poll(1, bar(0, 0))])
    append_parquet_file(history, BAR_HISTORY, [bar(i, i, 10.0 + i) for i in range(10)])
    predictions = scheduled_run.run_all(spark, polls, history, work_dir, Folder(topic))
    assert (
        to_sorted_tuples(predictions, "pred_id")
        == to_sorted_tuples(Folder(topic).read(spark), "msg_id")
        == [(1,)]
    )

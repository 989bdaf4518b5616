"""The command line: `python -m tickloom <command> --help` describes each job."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tickloom import catalog
from tickloom.models.scoring import load_scorer
from tickloom.operators.cleaning import with_parsed_time
from tickloom.plans import (
    answers,
    bars,
    dashboard,
    forecasts,
    maintenance,
    return_models,
    training,
)
from tickloom.session import build_session, default_symbol
from tickloom.sources.feeds import Folder, resolve_feed, resolve_target
from tickloom.sources.outputs import save_table
from tickloom.sources.tables import (
    ALERT_RULES,
    BAR_HISTORY,
    BAR_MESSAGES,
    PREDICTIONS,
    SAVED_MODELS,
    TICKS,
    VENDOR_POLLS,
    read_store,
)
from tickloom.sources.vendor_files import FILE_FORMATS
from tickloom.streaming import (
    alerts,
    history_import,
    live_chart,
    live_views,
    model_updates,
    publishing,
    repairs,
    retraining,
    revisions,
    scheduled_run,
    scoring,
    sessions,
    trades,
    upkeep,
)
from tickloom.streaming.runner import LIVE_TRIGGER_INTERVAL, await_termination

Arguments = argparse.Namespace
Handler = Callable[[SparkSession, Arguments], DataFrame | None]

_TRAINERS = {
    "pooled": training.train_pooled_model,
    "by-symbol": training.train_symbol_models,
    "ridge": training.tune_symbol_models,
    "direction": return_models.train_direction_model,
    "robust": return_models.train_robust_model,
    "forest": return_models.train_forest,
}
# Each live table, with the kind of feed that it follows.
_LIVE_TABLES = {
    "minute-bars": (TICKS, trades.start_bar_building),
    "vwap": (TICKS, trades.start_sliding_vwap),
    "latest-values": (PREDICTIONS, live_views.start_latest_values),
    "chart": (PREDICTIONS, live_views.start_chart),
    "quarantine": (BAR_MESSAGES, scoring.start_quarantine),
    "first-occurrences": (BAR_MESSAGES, revisions.start_dropping_repeats),
    "daily-candles": (BAR_MESSAGES, revisions.start_daily_candles),
    "sessions": (BAR_MESSAGES, sessions.start_sessions),
    "refitted-model": (BAR_HISTORY, model_updates.start_refitting),
    "serving-models": (SAVED_MODELS, model_updates.start_deployment),
}
# The upserted tables, whose folders hold changes that have to be resolved on reading.
_UPSERTED_TABLES = {
    "vwap": trades.vwap_table,
    "latest-values": live_views.latest_values_table,
    "chart": live_views.chart_table,
    "daily-candles": revisions.daily_candles_table,
    "outcomes": revisions.outcomes_table,
    "merged-history": revisions.merged_history_table,
    "sessions": sessions.sessions_table,
    "serving-models": model_updates.serving_table,
}


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Publish the newest bar of every vendor poll."""
    polls = Folder(args.polls, VENDOR_POLLS)
    target = resolve_target(args.target)
    job = publishing.start_publishing(
        spark, polls, target, args.incomplete, args.checkpoint, args.every
    )
    await_termination(job)


def _train(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train a model on the bar history, and save it in place of the previous one."""
    return _TRAINERS[args.kind](spark, args.history, args.model)


def _score(spark: SparkSession, args: Arguments) -> None:
    """Score live bar messages into the prediction store."""
    locations = (args.models, args.store, args.rejects, args.checkpoint)
    source = resolve_feed(args.source)
    await_termination(
        scoring.start_scoring(spark, source, *locations, args.every, args.skip_backlog)
    )


def _run(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish, train and score whatever has arrived since the last run."""
    feed = args.feed and resolve_feed(args.feed)
    return scheduled_run.run_all(spark, args.polls, args.history, args.work, feed)


def _candles(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show each symbol's candles within a time frame."""
    shown = dashboard.chart_candles(
        read_store(spark, args.store), args.time_frame, args.symbol
    )
    return shown.orderBy("symbol", "position")


def _insight(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show each symbol's latest close and prediction."""
    return dashboard.latest_insight(read_store(spark, args.store), args.symbol).orderBy(
        "symbol"
    )


def _watch(spark: SparkSession, args: Arguments) -> None:
    """Publish and score all polls, and show one symbol's chart at every refresh."""
    charts = live_chart.serve_chart(
        spark,
        Folder(args.polls, VENDOR_POLLS),
        resolve_feed(args.feed),
        *(args.models, args.store, args.rejects, args.incomplete, args.checkpoint),
        symbol=args.symbol or default_symbol(spark),
        time_frame=args.time_frame,
        refresh_seconds=args.refresh or None,
    )
    for chart in charts:
        chart.orderBy("position").show(args.rows, truncate=False)


def _ask(spark: SparkSession, args: Arguments) -> DataFrame:
    """Answer a question about the store, such as 'average close per day'."""
    return answers.ask(read_store(spark, args.store), args.question)


def _sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run Spark SQL over the store, which is the view `predictions` with a parsed time `ts`."""
    with_parsed_time(read_store(spark, args.store)).createOrReplaceTempView(
        "predictions"
    )
    return spark.sql(args.statement)


def _query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a named query over the tables of a data folder."""
    return catalog.named_queries()[args.name](spark, args.data)


def _import_history(spark: SparkSession, args: Arguments) -> None:
    """Import new vendor files into a bar table."""
    history_import.import_history(spark, args.files, args.format, args.table)


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Send the whole bar history as messages."""
    publishing.backfill(
        BAR_HISTORY.read(spark, args.history), resolve_target(args.target)
    )


def _build_bars(spark: SparkSession, args: Arguments) -> DataFrame:
    """Build a bar table from recorded trades."""
    return bars.write_bars(spark, args.ticks, args.target, args.minutes)


def _migrate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write a typed, date-partitioned copy of the store."""
    return maintenance.migrate_store(spark, args.store, args.target)


def _compact(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write a copy of the store with one row per bar."""
    return maintenance.compact_store(spark, args.store, args.target)


def _rescore(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write a copy of the store that is scored by the current models."""
    return forecasts.rescore_store(spark, args.store, args.models, args.target)


def _maintain(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write a copy of the store with new messages added and each bar once, freshly scored."""
    locations = (args.models, args.store, args.target, args.work)
    return upkeep.maintain_store(spark, resolve_feed(args.source), *locations)


def _retrain(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge live bars into the history, refit each symbol's model and deploy it."""
    locations = (args.history, args.models, args.work)
    return retraining.retrain(spark, resolve_feed(args.source), *locations)


def _repair(spark: SparkSession, args: Arguments) -> DataFrame:
    """Send and score the history's bars that the store lacks."""
    locations = (args.models, args.store, args.rejects, args.checkpoint)
    return repairs.repair_store(
        spark, args.history, resolve_feed(args.feed), *locations
    )


def _replay_quarantine(spark: SparkSession, args: Arguments) -> None:
    """Score the quarantined messages that are complete but wrongly written."""
    repairs.replay_quarantine(
        spark, args.quarantine, args.models, args.store, args.kept
    )


def _follow(spark: SparkSession, args: Arguments) -> None:
    """Keep a live table current from its feed."""
    table, start_job = _LIVE_TABLES[args.table]
    source = (
        resolve_feed(args.source)
        if table is BAR_MESSAGES
        else Folder(args.source, table)
    )
    await_termination(
        start_job(spark, source, args.target, args.checkpoint, args.every)
    )


def _alerts(spark: SparkSession, args: Arguments) -> None:
    """Fire price-threshold rules on live bars."""
    rules = ALERT_RULES.read(spark, args.rules)
    await_termination(alerts.start_alerts(spark, *_stream_arguments(args), rules=rules))


def _outcomes(spark: SparkSession, args: Arguments) -> None:
    """Pair live predictions with the closes that follow."""
    score = load_scorer(spark, args.models)
    await_termination(
        revisions.start_outcomes(spark, *_stream_arguments(args), score=score)
    )


def _merge_history(spark: SparkSession, args: Arguments) -> None:
    """Upsert live bars into a table that starts from the history."""
    history = BAR_HISTORY.read(spark, args.history)
    await_termination(
        revisions.start_history_merge(spark, *_stream_arguments(args), history=history)
    )


def _read(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show the current rows of an upserted live table; with --output, save a plain copy."""
    return _UPSERTED_TABLES[args.table](spark, args.target).read()


def _stream_arguments(args: Arguments) -> tuple:
    return resolve_feed(args.source), args.target, args.checkpoint, args.every


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tickloom",
        epilog="A feed of messages is a folder or kafka://servers/topic?option=value.",
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many result rows to print"
    )
    parser.add_argument(
        "--output", help="save the whole result as a table at this path"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(handler: Handler, *locations: str) -> argparse.ArgumentParser:
        name = handler.__name__.strip("_").replace("_", "-")
        sub = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(handler=handler)
        for location in locations:
            sub.add_argument(f"--{location}", required=True, metavar="PATH")
        return sub

    def stream(handler: Handler, *locations: str) -> argparse.ArgumentParser:
        sub = command(handler, *locations, "checkpoint")
        sub.add_argument(
            "--every",
            default=LIVE_TRIGGER_INTERVAL,
            help="trigger interval (default: %(default)s)",
        )
        sub.add_argument(
            "--once",
            dest="every",
            action="store_const",
            const=None,
            help="process what has arrived, then stop",
        )
        return sub

    stream(_publish, "polls", "target", "incomplete")
    command(_train, "history", "model").add_argument(
        "--kind", choices=_TRAINERS, default="pooled"
    )
    stream(_score, "source", "models", "store", "rejects").add_argument(
        "--skip-backlog", action="store_true", help="begin at the newest message"
    )
    command(_run, "polls", "history", "work").add_argument(
        "--feed", help="default: WORK/topic"
    )
    candles = command(_candles, "store")
    insight = command(_insight, "store")
    outputs = ("store", "rejects", "incomplete", "checkpoint")
    watch = command(_watch, "polls", "feed", "models", *outputs)
    watch.add_argument("--symbol", help="default: the default instrument")
    watch.add_argument(
        "--refresh", type=int, default=60, help="seconds; 0 catches up and stops"
    )
    for view in (candles, insight):
        view.add_argument(
            "--symbol", action="append", help="may be repeated (default: all)"
        )
    for view in (candles, watch):
        default = dashboard.DEFAULT_TIME_FRAME
        view.add_argument(
            "--time-frame", default=default, help="minutes, or a label: '1 Hour'"
        )
    command(_ask, "store").add_argument("question")
    command(_sql, "store").add_argument("statement")
    command(_query, "data").add_argument(
        "name", choices=catalog.named_queries(), metavar="name"
    )
    command(_import_history, "files", "table").add_argument(
        "--format", choices=FILE_FORMATS, default="csv"
    )
    command(_backfill, "history", "target")
    command(_build_bars, "ticks", "target").add_argument(
        "--minutes", type=int, default=1
    )
    command(_migrate, "store", "target")
    command(_compact, "store", "target")
    command(_rescore, "store", "models", "target")
    command(_maintain, "source", "models", "store", "target", "work")
    command(_retrain, "source", "history", "models", "work")
    command(_repair, "history", "feed", "models", "store", "rejects", "checkpoint")
    command(_replay_quarantine, "quarantine", "models", "store", "kept")
    stream(_follow, "source", "target").add_argument("table", choices=_LIVE_TABLES)
    stream(_alerts, "source", "rules", "target")
    stream(_outcomes, "source", "models", "target")
    stream(_merge_history, "source", "history", "target")
    command(_read, "target").add_argument("table", choices=_UPSERTED_TABLES)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("tickloom").setLevel(logging.INFO)
    result = args.handler(build_session(), args)
    if result is not None:
        if args.output:
            result = save_table(result, args.output)
        result.show(args.rows, truncate=False)

"""Streaming jobs that incrementally refit models on new history and deploy saved models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, sqrt
from pyspark.sql.types import ArrayType

from tickloom.functions.times import MICROS_PER_DAY
from tickloom.models import moments
from tickloom.models.dataset import label
from tickloom.models.scoring import get_latest_models
from tickloom.operators.cleaning import drop_incomplete, get_latest_versions
from tickloom.schemas import COEFFICIENT_FIELDS, COEFFICIENTS, DOUBLE, LONG, schema
from tickloom.sources.feeds import Folder
from tickloom.sources.outputs import KeyedTable, SnapshotTable
from tickloom.sources.tables import BAR_HISTORY, SAVED_MODELS
from tickloom.streaming.replay import replay
from tickloom.streaming.runner import (
    LIVE_TRIGGER_INTERVAL,
    Job,
    fail_on_out_of_order,
    sink_micro_batches,
)

REFITTED_MODEL_SCHEMA = schema(
    **COEFFICIENT_FIELDS,
    n_train=LONG,
    train_rmse=DOUBLE,
    moments=schema(n=LONG, mean=ArrayType(DOUBLE), cov=ArrayType(DOUBLE)),
)


def refitted_model_table(spark: SparkSession, target: str) -> SnapshotTable:
    """Return the table holding the current pooled model and the moments for the next refit."""
    return SnapshotTable(spark, f"{target}/model", REFITTED_MODEL_SCHEMA)


def refit(model_df: DataFrame, labelled_df: DataFrame) -> DataFrame:
    """Update the model with `labelled_df`; equivalent to a full fit on the old and new rows."""
    new_moments = moments.compute_moments(labelled_df).selectExpr(
        "1 AS step", "struct(moments.n, moments.mean, moments.cov) AS moments"
    )
    all_moments = model_df.selectExpr("0 AS step", "moments").unionByName(new_moments)
    pooled_moments = moments.accumulate_moments(
        all_moments, "moments", [], "step"
    ).filter("step = 1 AND moments.n > 0")
    return moments.fit(pooled_moments, "moments").select(
        *COEFFICIENTS,
        expr("moments.n AS n_train"),
        sqrt(moments.mean_squared_error("moments")).alias("train_rmse"),
        "moments",
    )


def start_refitting(
    spark: SparkSession,
    source: Folder,
    target: str,
    checkpoint: str,
    every: str | None = LIVE_TRIGGER_INTERVAL,
) -> Job:
    """Start a stream that refits the pooled model in `<target>/model` after each history batch.

    Earlier batches are never reread: the model stores the moments of its training rows, and each
    symbol's latest bar is buffered in `<target>/unlabelled` until its label is available. Batches
    must therefore arrive in event-time order; the job fails on a bar older than the buffered one.
    """
    model_table = refitted_model_table(spark, target)
    unlabelled_table = KeyedTable(
        spark, f"{target}/unlabelled", BAR_HISTORY.columns, ["symbol"]
    )

    def write_batch(bars: DataFrame, batch: str) -> None:
        if unlabelled_table.holds(batch):
            return
        buffered_bars = unlabelled_table.read()
        earliest_bars = bars.groupBy("symbol").agg(
            expr("min(struct(ts, bar_id)) AS first_bar")
        )
        fail_on_out_of_order(
            earliest_bars.join(buffered_bars, "symbol").filter(
                "first_bar < struct(ts, bar_id)"
            )
        )
        # Write the model first, because it depends on the bars buffered before this batch.
        model_table.replace(
            refit(model_table.read(), label(bars.unionByName(buffered_bars))), batch
        )
        unlabelled_table.upsert(
            get_latest_versions(bars, ["symbol"], "ts", "bar_id"), batch
        )

    complete_bars = drop_incomplete(source.stream_in_order(spark))
    return [sink_micro_batches(complete_bars, write_batch, checkpoint, every)]


def serving_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of one model per symbol, versioned by `model_id`, for scoring to load."""
    return KeyedTable(spark, path, SAVED_MODELS.columns, ["symbol"], version="model_id")


def start_deployment(
    spark: SparkSession,
    source: Folder,
    target: str,
    checkpoint: str,
    every: str | None = LIVE_TRIGGER_INTERVAL,
) -> Job:
    """Start a stream that atomically upserts each batch of saved models into the serving table."""
    table = serving_table(spark, target)

    def write_batch(models_df: DataFrame, batch: str) -> None:
        table.upsert(get_latest_models(models_df), batch)

    return [sink_micro_batches(source.stream(spark), write_batch, checkpoint, every)]


def stream_refit_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all bar history in batches of whole days and return the pooled next-close model."""
    day_expr = f"floor(unix_micros(ts) / {MICROS_PER_DAY})"
    target = replay(
        spark, BAR_HISTORY, data_dir, start_refitting, order=day_expr, min_parts=2
    )
    return refitted_model_table(spark, target).read().drop("moments")


def deploy_latest_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deploy all saved models in several batches and return the serving table's rows."""
    target = replay(
        spark, SAVED_MODELS, data_dir, start_deployment, order="saved_at", min_parts=3
    )
    return serving_table(spark, target).read().selectExpr("symbol", "* EXCEPT (symbol)")

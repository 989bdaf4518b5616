"""End-to-end pipeline that publishes and scores vendor polls to refresh an instrument's chart."""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickloom.plans.dashboard import DEFAULT_TIME_FRAME, build_instrument_chart
from tickloom.session import default_symbol
from tickloom.sources.feeds import Feed, Folder
from tickloom.sources.tables import SAVED_MODELS, VENDOR_POLLS, read_store
from tickloom.storage import scratch_folder, short_lived_scratch
from tickloom.streaming.publishing import start_publishing
from tickloom.streaming.runner import running, await_termination
from tickloom.streaming.scoring import start_scoring


def serve_chart(
    spark: SparkSession,
    polls: Folder,
    feed: Feed,
    models_path: str,
    store_path: str,
    rejects_path: str,
    incomplete_path: str,
    checkpoint: str,
    *,
    symbol: str,
    time_frame: int | str = DEFAULT_TIME_FRAME,
    refresh_seconds: int | None = 60,
) -> Iterator[DataFrame]:
    """Publish and score polls for all symbols, and yield the chart for `symbol` on each refresh.

    A live chart is valid until the next one is requested. Closing the iterator stops the streams.
    If `refresh_seconds` is None, process the available data and yield a single chart. In both modes
    the streams resume from `checkpoint`, so no poll is skipped or duplicated.
    """
    publish_checkpoint = f"{checkpoint}/publish"
    score_checkpoint = f"{checkpoint}/score"
    publish = partial(
        start_publishing, spark, polls, feed, incomplete_path, publish_checkpoint
    )
    score = partial(
        start_scoring,
        spark,
        feed,
        models_path,
        store_path,
        rejects_path,
        score_checkpoint,
    )

    def build_chart() -> DataFrame:
        return build_instrument_chart(read_store(spark, store_path), symbol, time_frame)

    feed.create(spark)
    if refresh_seconds is None:
        await_termination(publish(every=None))
        await_termination(score(every=None))
        yield build_chart()
        return
    trigger_interval = f"{refresh_seconds} seconds"
    with running(publish(every=trigger_interval)) as publish_job, running(
        score(every=trigger_interval)
    ) as score_job:
        queries, stopped = [*publish_job, *score_job], False
        while not stopped:
            with short_lived_scratch():
                yield build_chart()
            stopped = any(
                q.awaitTermination(refresh_seconds / len(queries)) for q in queries
            )


def poll_to_instrument_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all vendor polls and return the default instrument's five-minute chart."""
    work_dir = scratch_folder(spark, "chart")
    (chart,) = serve_chart(
        spark,
        Folder.recorded(VENDOR_POLLS, data_dir),
        Folder(f"{work_dir}/topic"),
        SAVED_MODELS.path(data_dir),
        *(
            f"{work_dir}/{name}"
            for name in ("store", "rejects", "incomplete", "checkpoint")
        ),
        symbol=default_symbol(spark),
        refresh_seconds=None,
    )
    return chart.withColumnRenamed("pred_id", "poll_id")

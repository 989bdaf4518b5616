"""Failure recovery check: interrupt the scoring stream before a commit, resume it and count outputs.

Whether a batch replay is idempotent depends on the file system backing the store and checkpoint,
so run this against any new storage before using it in production.
"""

import threading

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tickloom.models.scoring import load_scorer
from tickloom.sources.tables import BAR_MESSAGES, SAVED_MODELS
from tickloom.storage import scratch_folder
from tickloom.streaming.replay import deliveries
from tickloom.streaming.runner import BatchWriter, sink_micro_batches, await_termination
from tickloom.streaming.scoring import rejects_table, scoring_writer, store_table


def interrupt_after_writing(
    stream: DataFrame, write_batch: BatchWriter, checkpoint: str
) -> None:
    """Write the stream's next batch, then stop before it is committed to the checkpoint."""
    batch_written = threading.Event()

    def write_and_stop(batch_df: DataFrame, batch_name: str) -> None:
        write_batch(batch_df, batch_name)
        batch_written.set()
        raise InterruptedError(f"planned stop after writing batch {batch_name}")

    try:
        await_termination(
            [sink_micro_batches(stream, write_and_stop, checkpoint, every=None)]
        )
    except StreamingQueryException:
        if not batch_written.is_set():
            raise


def count_outputs(stored: DataFrame, rejected: DataFrame) -> DataFrame:
    """Count each symbol's stored, scored and rejected messages."""
    outputs = stored.select("symbol", "pred_id", "predicted_price").unionByName(
        rejected.select("symbol", "reason"), allowMissingColumns=True
    )
    return outputs.groupBy("symbol").agg(
        expr("count(pred_id) AS n_stored"),
        expr("count(reason) AS n_rejected"),
        expr("count(predicted_price) AS n_scored"),
        expr("max(pred_id) AS last_msg_id"),
        expr("avg(predicted_price) AS mean_predicted"),
    )


def resume_scoring_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt and resume scoring, then return a summary of the outputs per symbol.

    The topic is delivered in parts. The stream stops after writing a batch from the second part,
    and the rest arrive while it is down. On restart, it must replay that batch before catching up.
    """
    work_dir = scratch_folder(spark, "recovery")
    store = store_table(spark, f"{work_dir}/store")
    rejects = rejects_table(spark, f"{work_dir}/rejects")
    write_batch = scoring_writer(
        load_scorer(spark, SAVED_MODELS.path(data_dir)), store, rejects
    )
    delivery_steps = deliveries(
        spark, BAR_MESSAGES, BAR_MESSAGES.path(data_dir), "msg_id", min_parts=3
    )
    messages = next(delivery_steps).stream(spark)
    checkpoint = f"{work_dir}/checkpoint"
    await_termination(
        [sink_micro_batches(messages, write_batch, checkpoint, every=None)]
    )
    next(delivery_steps)
    interrupt_after_writing(messages, write_batch, checkpoint)
    list(delivery_steps)
    await_termination(
        [sink_micro_batches(messages, write_batch, checkpoint, every=None)]
    )
    return count_outputs(store.read(), rejects.read())

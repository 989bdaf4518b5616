"""Helpers for starting and awaiting streaming queries.

Each job takes `every`: a trigger interval to keep running, or `None` to process the available data
and stop. In both cases the job resumes from its checkpoint.
"""

import hashlib
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickloom.storage import short_lived_scratch

LIVE_TRIGGER_INTERVAL = "60 seconds"

BatchWriter = Callable[[DataFrame, str], None]
Job = Sequence[StreamingQuery]


def sink_to_folder(
    stream: DataFrame, path: str, checkpoint: str, every: str | None
) -> StreamingQuery:
    """Append a stream exactly once to a Parquet folder, which must have no other writers."""
    return _start_query(
        stream.writeStream.format("parquet").option("path", path), checkpoint, every
    )


def sink_micro_batches(
    stream: DataFrame,
    write_batch: BatchWriter,
    checkpoint: str,
    every: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Pass each micro-batch to `write_batch` with a unique name that is stable across replays.

    The name includes the query ID because batch IDs restart with each new checkpoint, which would
    cause a table to treat new batches as replays.
    """

    def write_named_batch(rows: DataFrame, batch_id: int) -> None:
        query_id = rows.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if query_id is None:
            raise RuntimeError(
                "micro-batches cannot be named unless PYSPARK_PIN_THREAD is true"
            )
        with short_lived_scratch():
            write_batch(rows, f"{query_id}-{batch_id}")

    return _start_query(
        stream.writeStream.outputMode(mode).foreachBatch(write_named_batch),
        checkpoint,
        every,
    )


def table_checkpoint_path(table_path: str, purpose: str, source_path: str) -> str:
    """Return a hidden checkpoint path inside the table's folder for tracking progress per source."""
    source_hash = hashlib.sha256(source_path.rstrip("/").encode()).hexdigest()[:16]
    return f"{table_path}/_{purpose}-{source_hash}"


@contextmanager
def running(job: Job) -> Iterator[Job]:
    """Yield the job and stop any of its queries that are still active on exit."""
    try:
        yield job
    finally:
        for query in job:
            if query.isActive:
                query.stop()


def await_termination(job: Job) -> None:
    """Block until all of a job's queries terminate. If one fails, stop the others and raise."""
    with running(job):
        while not all([query.awaitTermination(1) for query in job]):
            continue


def process_all_available(job: Job) -> None:
    """Block until a running job has processed all data that arrived before this call."""
    for query in job:
        # The first call may return based on a source poll that started before the data arrived.
        query.processAllAvailable()
        query.processAllAvailable()


def fail_on_out_of_order(out_of_order_rows: DataFrame) -> None:
    """Raise `ValueError` with an example row if `out_of_order_rows` is not empty."""
    if (example := out_of_order_rows.first()) is not None:
        raise ValueError(
            f"the feed is out of order: {example.asDict()} arrived too late"
        )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch for reuse and unpersist it on exit. Lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _start_query(
    writer: DataStreamWriter, checkpoint: str, every: str | None
) -> StreamingQuery:
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()

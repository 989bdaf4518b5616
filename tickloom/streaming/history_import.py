"""Incremental import of vendor history files into a typed, date-partitioned bar table."""

from collections.abc import Mapping

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tickloom.operators.cleaning import drop_incomplete, with_day
from tickloom.schemas import (
    BINARY,
    DATE,
    LONG,
    STRING,
    TIMESTAMP,
    extend_schema,
    schema,
)
from tickloom.sources.feeds import NO_FILE_AGE_LIMIT_OPTIONS
from tickloom.sources.outputs import AppendTable
from tickloom.sources.tables import BAR_HISTORY
from tickloom.sources.vendor_files import FILE_FORMATS, read_vendor_files
from tickloom.streaming.runner import (
    table_checkpoint_path,
    sink_micro_batches,
    await_termination,
)

IMPORTED_BARS_SCHEMA = extend_schema(BAR_HISTORY.columns, file_format=STRING, day=DATE)

_FILE_LISTING_SCHEMA = schema(
    path=STRING, modificationTime=TIMESTAMP, length=LONG, content=BINARY
)
_FILES_PER_BATCH = 10_000


def imported_bars_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the append-only table of imported bars, which training can read as bar history."""
    return AppendTable(spark, path, IMPORTED_BARS_SCHEMA, partition_by="day")


def import_history(
    spark: SparkSession,
    source_path: str,
    file_format: str,
    table_path: str,
    options: Mapping[str, str] | None = None,
) -> None:
    """Append the complete bars from files in `source_path` that have not been imported yet.

    Processed files are checkpointed per source directory, so a rerun reads only new files. A file
    missing a required column raises a `ValueError` before any of its batch is committed; fix or
    remove the file and rerun to resume.
    """
    if file_format not in FILE_FORMATS:
        raise ValueError(
            f"unknown format {file_format!r}; choose from {', '.join(FILE_FORMATS)}"
        )
    table, options, validation_errors = (
        imported_bars_table(spark, table_path),
        options or {},
        [],
    )

    def write_batch(files_df: DataFrame, batch: str) -> None:
        if table.holds(batch) or not (
            paths := [file.path for file in files_df.collect()]
        ):
            return
        try:
            bars = read_vendor_files(spark, paths, file_format, options)
        except ValueError as error:
            validation_errors.append(error)
            raise
        complete_bars = with_day(drop_incomplete(bars).filter("ts IS NOT NULL"))
        table.append(complete_bars.withColumn("file_format", lit(file_format)), batch)

    stream_options = {
        **NO_FILE_AGE_LIMIT_OPTIONS,
        "maxFilesPerTrigger": _FILES_PER_BATCH,
        **options,
    }
    new_files = spark.readStream.load(
        source_path, "binaryFile", _FILE_LISTING_SCHEMA, **stream_options
    )
    checkpoint = table_checkpoint_path(
        table_path, f"imports/{file_format}", source_path
    )
    try:
        await_termination(
            [
                sink_micro_batches(
                    new_files.select("path"), write_batch, checkpoint, every=None
                )
            ]
        )
    except StreamingQueryException:
        if validation_errors:
            raise validation_errors[0] from None
        raise

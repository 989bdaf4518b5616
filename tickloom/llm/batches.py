"""Helpers for processing Arrow batches in small slices to bound worker memory usage."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

SLICE_BYTES = 2 * 2**20

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Set the Arrow batch size to `SLICE_BYTES` unless the session already configures it.

    The JVM and the Python worker each hold several off-heap copies of a batch.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, SLICE_BYTES)


def text_or_empty(column: str) -> Column:
    """Cast a column to valid UTF-8, replacing null with "" and invalid bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def bytes_or_empty(column: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary")


def map_slices(
    column: Column,
    func_factory: Callable[[], Callable[[pa.Array], pa.Array]],
    result_type: str,
) -> Column:
    """Map a function over slices of a string or array column.

    `func_factory` is called once per task to create the function.
    """

    @arrow_udf(result_type)
    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for values in batches:
            for start, stop in split_by_weight(value_byte_sizes(values), SLICE_BYTES):
                yield func(values[start:stop])
        # Workers are reused across tasks and would otherwise hold on to their peak memory.
        del func
        pa.default_memory_pool().release_unused()

    set_default_arrow_batch_size(SparkSession.active())
    return apply_to_slices(column)


def value_byte_sizes(values: pa.Array) -> np.ndarray:
    """Return the size in bytes of each string, binary value or numeric list."""
    if pa.types.is_list(values.type):
        lengths = pc.list_value_length(values).fill_null(0).to_numpy().astype(np.int64)
        return lengths * values.type.value_type.byte_width
    return pc.binary_length(values).fill_null(0).to_numpy()


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges whose weight, excluding the last item, is at most `limit`."""
    starts = np.flatnonzero(run_starts(lengths_to_offsets(weights)[:-1] // limit))
    return pairwise([*starts.tolist(), len(weights)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand the given ranges into one flat array of indexes."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's data, and the offsets into it."""
    _, offsets, data = values.buffers()
    is_large = values.type in (pa.large_string(), pa.large_binary())
    offsets = np.frombuffer(offsets, np.int64 if is_large else np.int32)
    offsets = offsets[values.offset : values.offset + len(values) + 1].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_view(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a data buffer and offsets. Inverse of `byte_view`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def concat_runs(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the binary values between each pair of adjacent `offsets`."""
    data, value_offsets = byte_view(values)
    return from_byte_view(data, value_offsets[offsets])


def rows_as_bytes(matrix: np.ndarray) -> pa.Array:
    """Serialise each matrix row to one binary value."""
    row_bytes = matrix.shape[1] * matrix.itemsize
    return from_byte_view(matrix.ravel(), np.arange(len(matrix) + 1) * row_bytes)


def bytes_as_rows(values: pa.Array, dtype: type) -> np.ndarray:
    """View binary values as matrix rows. Inverse of `rows_as_bytes`."""
    return byte_view(values)[0].view(dtype).reshape(len(values), -1)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], sizing_col: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows by the byte size of `sizing_col` without splitting any group.

    The input must be sorted by the integer columns `keys`.
    """
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        for start, stop in split_by_weight(
            value_byte_sizes(batch[sizing_col]), SLICE_BYTES
        ):
            rows = pa.concat_batches([*buffered, batch[start:stop]])
            last_group_start = np.flatnonzero(
                run_starts(*(rows[key].to_numpy() for key in keys))
            )[-1]
            if last_group_start:
                yield rows[:last_group_start]
            buffered = [rows[last_group_start:]]
    yield from buffered

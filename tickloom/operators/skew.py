"""Hot key detection and skew-aware aggregations and joins."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tickloom.session import (
    broadcast_threshold,
    hot_key_rows,
    shuffle_partitions,
    small_task_bytes,
)
from tickloom.storage import estimated_bytes, is_plain_scan, materialize, scanned_bytes

Transform = Callable[[DataFrame], DataFrame]

_BUCKETS_PER_TASK = 16
# Splits are assigned to tasks by hash, so several small ones balance better than one large one.
_SPLITS_PER_TASK = 4
_STORED_BYTES_PER_ROW = 16
# Spark's minimum input split is 4 MiB, so below this threshold most cores are idle.
_MIN_SCAN_BYTES_PER_CORE = 2 * 2**20
_MIN_REPARTITION_BYTES = 256 * 2**10
_UNKNOWN_BYTES = 2**62


@dataclass(frozen=True)
class HotKeys:
    """Skewed keys whose row count exceeds the average number of rows per task.

    Keys are counted by hash bucket, so the result stays small regardless of key cardinality. The
    few non-skewed keys that share a bucket with a hot key are also treated as hot.
    """

    condition: Column | None = None
    pieces: int = 1

    def __bool__(self) -> bool:
        return self.condition is not None

    @classmethod
    def find(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        count_col: str | None = None,
        tasks: int | None = None,
    ) -> "HotKeys":
        """Detect hot keys in one pass over the key columns, skipping small inputs.

        If `count_col` is given, `df` is pre-aggregated and that column holds the row counts.
        `tasks` is the partition count and defaults to the session's number of shuffle partitions.
        """
        spark = df.sparkSession
        min_rows = hot_key_rows(spark)
        tasks = tasks or shuffle_partitions(spark)
        if count_col is None and _is_small(df):
            return cls()
        bucket = pmod(xxhash64(*keys), lit(tasks * _BUCKETS_PER_TASK))
        counts = dict(df.groupBy(bucket).agg(F.sum(count_col or lit(1))).collect())
        rows_per_task = sum(counts.values()) / tasks
        hot_buckets = {
            bucket_id: n
            for bucket_id, n in counts.items()
            if n > max(min_rows, rows_per_task)
        }
        if not hot_buckets:
            return cls()
        n_splits = math.ceil(
            _SPLITS_PER_TASK * sum(hot_buckets.values()) / rows_per_task
        )
        return cls(bucket.isin(list(hot_buckets)), n_splits)


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize a reused DataFrame, unless its input is small enough to recompute cheaply."""
    return df if _is_small(df) else materialize(df)


def _is_small(df: DataFrame) -> bool:
    return scanned_bytes(df) <= hot_key_rows(df.sparkSession) * _STORED_BYTES_PER_ROW


def repartition_small_scan(df: DataFrame, id_col: str) -> DataFrame:
    """Repartition `df` before expensive per-row work if its scan is too small to use every core."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = 0 if df.isStreaming else scanned_bytes(df)
    if _MIN_REPARTITION_BYTES < size_bytes < cores * _MIN_SCAN_BYTES_PER_CORE:
        return df.repartition(cores, id_col)
    return df


def estimate_task_count(df: DataFrame) -> int:
    """Estimate a task count that keeps each task's input small, as a multiple of the core count.

    Spark sizes tasks by input bytes, which underestimates the work when rows fan out downstream.
    """
    spark = df.sparkSession
    size_bytes = scanned_bytes(df)
    if size_bytes >= _UNKNOWN_BYTES:
        return shuffle_partitions(spark)
    cores = spark.sparkContext.defaultParallelism
    return cores * max(1, math.ceil(size_bytes / (cores * small_task_bytes(spark))))


def apply_with_shared_shuffle(
    df: DataFrame,
    keys: Sequence[str],
    transform: Transform,
    *,
    if_hot: Transform | None = None,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Apply `transform` with a single shuffle. Each of its steps must group by at least `keys`.

    This helps when the first step has about as many groups as rows, as in deduplication, where
    map-side partial aggregation would not reduce the shuffle.

    Hot keys bypass the shared shuffle. They go through `if_hot` if given, or else `transform`,
    where each step then partially aggregates before its own shuffle. They are detected from
    `sized_by` if given, which avoids recomputing `df` just to count its rows.
    """
    hot_keys = HotKeys.find(df if sized_by is None else sized_by, keys)
    if not hot_keys:
        return transform(df.repartition(*keys))
    non_skewed = transform(df.filter(~hot_keys.condition).repartition(*keys))
    return non_skewed.unionByName((if_hot or transform)(df.filter(hot_keys.condition)))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the session's broadcast threshold."""
    return estimated_bytes(df) <= broadcast_threshold(df.sparkSession)


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    count_col: str | None = None,
) -> DataFrame:
    """Join `df` to a `lookup` table that is much smaller but still grows with the data.

    The table is broadcast if it is within the session's broadcast threshold. If the estimate is
    higher, it is materialized and measured; if it is still too large, a salted join is used.
    """
    if not fits_broadcast(lookup) and not is_plain_scan(lookup):
        lookup = materialize(lookup)
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(keys), how)
    return salted_join(df, lookup, keys, how, count_col)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    count_col: str | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting the hot keys of `df` across many tasks.

    Only the hot keys' rows in `lookup` are replicated. The salt is a hash of the row, so it is
    deterministic across task retries. If `count_col` names a column of `lookup` with per-key row
    counts, hot keys are detected from it without scanning `df`.
    """
    hot_keys = HotKeys.find(lookup if count_col else df, keys, count_col)
    if not hot_keys:
        return df.join(lookup, list(keys), how)
    n_salts = when(hot_keys.condition, hot_keys.pieces).otherwise(1)
    salted = df.withColumn("_salt", pmod(F.hash(*df.columns), n_salts))
    replicated = lookup.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")

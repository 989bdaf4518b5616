"""Helpers for validating and partitioning embedding columns and converting them to matrices."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema


def is_finite_vector(vector: Column) -> Column:
    """Check that a vector is non-null and contains no null, NaN or infinite values."""
    all_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    return coalesce(all_finite, lit(False))


def map_block_shard_pairs(
    queries: DataFrame,
    candidates: DataFrame,
    func: Callable[[pa.Table, pa.Table, int], pa.Table],
    schema: pa.Schema,
    values_per_task: int,
) -> DataFrame:
    """Apply `func(block, shard, width)` to every pair of query block and candidate shard.

    Both inputs have `id` and `vector` columns, and `width` is the maximum vector length. A task
    holds about `values_per_task` values from each side, so neither is broadcast. Rows are
    deduplicated by id, keeping the greatest vector. Empty blocks and shards are skipped.
    """
    (n_queries, query_width), (n_candidates, candidate_width) = (
        df.agg(count("*"), F.max(size("vector"))).first()
        for df in (queries, candidates)
    )
    width = max(query_width or 1, candidate_width or 1)
    n_cores = queries.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(1, math.ceil(n_queries * width / values_per_task))
    n_shards = max(n_cores, math.ceil(n_candidates * width / values_per_task))

    def bucket_and_replicate(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ) -> GroupedData:
        return (
            df.groupBy("id")
            .agg(F.max("vector").alias("vector"))
            .withColumn(bucket_col, pmod(xxhash64("id"), lit(n_buckets)).cast("int"))
            .withColumn(replica_col, explode(sequence(lit(0), lit(n_replicas - 1))))
            .repartition(4 * min(n_blocks * n_shards, 16 * n_cores), "block", "shard")
            .groupBy("block", "shard")
        )

    def process_pair(block: pa.Table, shard: pa.Table) -> pa.Table:
        return (
            func(block, shard, width)
            if len(block) and len(shard)
            else schema.empty_table()
        )

    return (
        bucket_and_replicate(queries, "block", n_blocks, "shard", n_shards)
        .cogroup(bucket_and_replicate(candidates, "shard", n_shards, "block", n_blocks))
        .applyInArrow(process_pair, from_arrow_schema(schema))
    )


def to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Build a matrix with one row per vector, right-padding short vectors with zeros."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(lengths), width or lengths.max(initial=1)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale rows by powers of two, which is exact, to avoid overflow or underflow when squaring."""
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving zero rows unchanged."""
    matrix = rescale_rows(matrix)
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300)

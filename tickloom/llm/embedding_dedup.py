"""Near-duplicate embedding detection: retrieve by binary code, verify by exact cosine."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    explode,
    lit,
    pmod,
    size,
    substring,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tickloom.llm.batches import bytes_as_rows, map_slices, rows_as_bytes
from tickloom.llm.binary_codes import HammingIndex
from tickloom.llm.buckets import link_within_buckets
from tickloom.llm.components import connected_components
from tickloom.llm.staging import run_staged
from tickloom.llm.vectors import (
    to_padded_matrix,
    map_block_shard_pairs,
    is_finite_vector,
    rescale_rows,
    normalize_rows,
)
from tickloom.operators.skew import lookup_join
from tickloom.storage import materialize

_CONTENT_HASH_COLUMNS = ["content_high", "content_low"]
_KEY_DTYPE = np.dtype(np.uint32)
_VALUES_PER_BLOCK = 2**20
_LINK_COUNTS_SCHEMA = pa.schema({"vec_id": pa.int64(), "exact": pa.int64()})


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.95,
    *,
    recall: float = 0.998,
    sample_rows: int = 8192,
    block_rows: int = 128,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Cluster near-duplicates, returning `vec_id`, `n_links`, `component_id` and `kept` per vector.

    Two vectors are linked if their double-precision cosine similarity is at least `min_cosine`.
    All rows are indexed, using codes trained on at most `sample_rows` vectors. There are no false
    positives. Pairs exactly at the threshold are found at the rate `recall`, and more similar pairs
    at a higher rate. The minimum id in a component is its `component_id` and is marked `kept`.
    Identical vectors are deduplicated before comparison.

    Vectors that are null, empty or all zero, or contain a null or non-finite value, are never
    linked. Short vectors are zero-padded. Rows with a null id are dropped, and for duplicate ids
    the lexicographically greatest vector is used. Other columns are ignored, and empty input gives
    empty output.
    """
    if not 0 < min_cosine <= 1 or not 0 < recall < 1:
        raise ValueError("min_cosine and recall must lie between 0 and 1")

    def find_links(distinct_vectors: DataFrame) -> DataFrame:
        n_rows, n_dims = distinct_vectors.agg(
            count("*"), F.max(size("payload"))
        ).first()
        if not n_rows:
            return distinct_vectors.selectExpr("id", "id AS other", "weight AS n_links")
        sample_key = pmod(xxhash64("id", lit(seed)), lit(n_rows))
        sample = (
            distinct_vectors.filter(sample_key < sample_rows)
            .orderBy(sample_key, "id")
            .limit(sample_rows)
            .toArrow()
        )
        unit_vectors = normalize_rows(to_padded_matrix(sample["payload"], n_dims))
        index = HammingIndex.fit(unit_vectors, n_rows, min_cosine, recall, seed)
        return link_within_buckets(
            _build_hash_table_entries(distinct_vectors, index),
            distinct_vectors.select("id", "payload"),
            partial(_hamming_predicate, index.radius),
            partial(_cosine_predicate, min_cosine),
            block_rows,
        )

    def run_pipeline() -> DataFrame:
        vectors = materialize(
            _build_payloads(embeddings, id_col, vector_col)
            .groupBy("id")
            .agg(F.max("payload").alias("payload"))
            .withColumns(
                {name: xxhash64(lit(name), "payload") for name in _CONTENT_HASH_COLUMNS}
            )
        )
        distinct_vectors = materialize(
            vectors.filter(col("payload").isNotNull())
            .groupBy(*_CONTENT_HASH_COLUMNS, "payload")
            .agg(F.min("id").alias("id"), count("*").alias("weight"))
        )
        links = materialize(find_links(distinct_vectors))
        link_counts = links.groupBy("id").agg(F.sum("n_links").alias("n_links"))
        results = (
            distinct_vectors.join(connected_components(links), "id", "left")
            .join(link_counts, "id", "left")
            .select(
                *_CONTENT_HASH_COLUMNS,
                (coalesce("n_links", lit(0)) + col("weight") - 1).alias("n_links"),
                coalesce("component", "id").alias("component"),
            )
        )
        component = coalesce("component", "id")
        return lookup_join(
            vectors.drop("payload"), results, _CONTENT_HASH_COLUMNS
        ).select(
            col("id").alias("vec_id"),
            coalesce("n_links", lit(0)).alias("n_links"),
            component.alias("component_id"),
            (col("id") == component).alias("kept"),
        )

    return run_staged(embeddings.sparkSession, run_pipeline)


def audit_recall(
    embeddings: DataFrame,
    dedup_results: DataFrame,
    min_cosine: float = 0.95,
    *,
    every: int = 100,
    values_per_task: int = 2**22,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Measure the recall of `find_near_duplicate_vectors` against brute force on the same table.

    Each vector whose id is divisible by `every` is used as a query and compared with all others.
    Returns one row with `n_queries`, `exact_links`, `found_links` and `recall`, which is 1 if there
    are no true links. Invalid vectors, which can never be linked, are excluded from the queries.
    """
    if every < 1:
        raise ValueError("every must be positive")

    def count_links(block: pa.Table, shard: pa.Table, n_dims: int) -> pa.Table:
        queries, candidates = (
            normalize_rows(to_padded_matrix(side["vector"], n_dims))
            for side in (block, shard)
        )
        query_ids = block["id"].to_numpy()
        candidate_ids = shard["id"].to_numpy()
        counts = np.zeros(len(block), np.int64)
        batch_size = max(1, values_per_task // len(shard))
        for start in range(0, len(block), batch_size):
            batch = slice(start, start + batch_size)
            is_linked = (queries[batch] @ candidates.T >= min_cosine) & (
                query_ids[batch, None] != candidate_ids
            )
            counts[batch] = is_linked.sum(axis=1)
        return pa.table([query_ids, counts], _LINK_COUNTS_SCHEMA)

    vectors = (
        _build_payloads(embeddings, id_col, vector_col).toDF("id", "vector").dropna()
    )
    query_vectors = vectors.filter(col("id") % every == 0)
    return (
        map_block_shard_pairs(
            query_vectors, vectors, count_links, _LINK_COUNTS_SCHEMA, values_per_task
        )
        .groupBy("vec_id")
        .agg(F.sum("exact").alias("exact"))
        .join(dedup_results.select("vec_id", "n_links"), "vec_id", "left")
        .agg(count("*"), zeroifnull(F.sum("exact")), zeroifnull(F.sum("n_links")))
        .toDF("n_queries", "exact_links", "found_links")
        .withColumn(
            "recall", coalesce(try_divide("found_links", "exact_links"), lit(1.0))
        )
    )


def _build_payloads(embeddings: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Select each non-null `id` with its vector as `payload` (null unless finite and non-zero)."""
    vector = col(vector_col).cast("array<double>")
    is_valid = is_finite_vector(vector) & exists(vector, lambda x: x != 0)
    return (
        embeddings.select(col(id_col).cast("long"), when(is_valid, vector))
        .toDF("id", "payload")
        .filter(col("id").isNotNull())
    )


def _build_hash_table_entries(
    distinct_vectors: DataFrame, index: HammingIndex
) -> DataFrame:
    def encode(vectors: pa.Array) -> pa.Array:
        keys = index.keys(normalize_rows(to_padded_matrix(vectors, len(index.centre))))
        return rows_as_bytes(keys.astype(_KEY_DTYPE))

    memory_fraction = (len(index.centre) + index.tables) / _VALUES_PER_BLOCK
    code = map_slices(col("payload"), lambda: encode, "binary")
    key = substring("code", col("table") * _KEY_DTYPE.itemsize + 1, _KEY_DTYPE.itemsize)
    return (
        materialize(distinct_vectors.select("id", "weight", code.alias("code")))
        .withColumn("table", explode(lit(list(range(index.tables)))))
        .withColumn("bucket", xxhash64("table", key))
        .withColumns({"load": lit(memory_fraction), "settled": lit(False)})
    )


def _hamming_predicate(radius: int, rows: pa.RecordBatch):
    """Build a predicate matching pairs whose codes are within Hamming distance `radius`.

    To avoid duplicates, a pair matches only in the first table where its keys collide.
    """
    keys = bytes_as_rows(rows["code"], _KEY_DTYPE)
    table_ids = rows["table"].to_numpy()

    def predicate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        diff_bits = keys[left] ^ keys[right]
        mask = np.bitwise_count(diff_bits).sum(axis=1) <= radius
        mask[mask] = diff_bits[mask].argmin(axis=1) == table_ids[left[mask]]
        return mask

    return predicate


def _cosine_predicate(min_cosine: float, rows: pa.RecordBatch):
    vectors = rescale_rows(to_padded_matrix(rows["payload"]))
    norms = np.linalg.norm(vectors, axis=1)

    def predicate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        dot_products = np.einsum("ij,ij->i", vectors[left], vectors[right])
        return dot_products / (norms[left] * norms[right]) >= min_cosine

    return predicate

"""Exact top-k inner-product search using MaxScore (Turtle and Flood, 1995).

Each dimension is a term whose postings are the candidates' integer values in that dimension. A
term's upper bound is its maximum score contribution. Terms whose combined bounds do not exceed a
query's current k-th score are non-essential. Only essential postings are traversed; the rest are
probed in descending bound order, and only for candidates that can still enter the top k.

Candidates are partitioned into shards and queries into blocks. Each task searches one shard for one
block, so neither side is broadcast. The per-shard results are then merged.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    floor,
    lit,
    row_number,
    transform,
)

from tickloom.llm.batches import lengths_to_offsets
from tickloom.llm.vectors import (
    to_padded_matrix,
    map_block_shard_pairs,
    is_finite_vector,
)

_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)
_QUERIES_PER_BATCH = 128
_FIRST_STRETCH, _LONGEST_STRETCH = 16, 2048


def quantise(
    embeddings: DataFrame,
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Quantize each vector's components as `floor(scale * x)`, returning `vec_id` and `terms`.

    Drops rows with a null id, vectors that are null or contain a null or non-finite value, and
    vectors whose squared norm would overflow a 64-bit integer.
    """
    scaled = transform(col(vector_col), lambda x: x.cast("double") * scale)
    sq_norm_bound = aggregate(
        "scaled", lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) ** 2
    )
    return (
        embeddings.select(
            col(id_col).cast("long").alias("vec_id"), scaled.alias("scaled")
        )
        .filter(
            col("vec_id").isNotNull()
            & is_finite_vector(col("scaled"))
            & (sq_norm_bound < 2.0**63)
        )
        .select("vec_id", transform("scaled", lambda x: floor(x)).alias("terms"))
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    values_per_task: int = 2**22,
) -> DataFrame:
    """Return each query's top `k` candidates, excluding itself, as (query_id, rank, vec_id, score).

    Both inputs must come from `quantise`. Ties go to the smaller id, and a query with fewer than `k`
    candidates returns all of them. Short vectors are zero-padded. Rows are deduplicated by id,
    keeping the greatest vector. The result is empty if either input is empty. Each task holds about
    `values_per_task` values from each input.
    """
    if k < 1:
        raise ValueError("k must be positive")
    inputs = (
        df.selectExpr("vec_id AS id", "terms AS vector") for df in (queries, candidates)
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        map_block_shard_pairs(
            *inputs, partial(_search_shard, k=k), _HITS_SCHEMA, values_per_task
        )
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


def max_score(
    weights: np.ndarray, postings: np.ndarray, thresholds: np.ndarray
) -> tuple:
    """Return the query index, candidate index and score of each pair above its query's threshold.

    `weights` has one row per query and `postings` has one row per term.
    """
    extremes = weights * postings.max(axis=1), weights * postings.min(axis=1)
    upper_bounds = np.maximum(np.maximum(*extremes), 0)
    term_order = np.argsort(upper_bounds, axis=1, kind="stable")
    cum_bounds = np.cumsum(np.take_along_axis(upper_bounds, term_order, axis=1), axis=1)
    non_essential = cum_bounds <= thresholds[:, None]
    sorted_weights = np.take_along_axis(weights, term_order, axis=1)
    essential_weights = np.zeros_like(weights)
    np.put_along_axis(
        essential_weights, term_order, np.where(non_essential, 0, sorted_weights), 1
    )
    essential_terms = np.flatnonzero(essential_weights.any(axis=0))
    partial_scores = essential_weights[:, essential_terms] @ postings[essential_terms]

    # Column n is the cutoff a partial score must exceed while the n lowest-bound terms are unprobed.
    cutoffs = thresholds[:, None] - np.hstack(
        [np.zeros_like(cum_bounds[:, :1]), cum_bounds]
    )
    all_queries = np.arange(len(weights))
    n_unprobed = non_essential.sum(axis=1)
    query_idx, candidate_idx = np.nonzero(
        partial_scores > cutoffs[all_queries, n_unprobed][:, None]
    )
    scores = partial_scores[query_idx, candidate_idx]
    while len(query_idx) and n_unprobed.any():
        terms = term_order[all_queries, n_unprobed - 1]
        term_weights = np.where(n_unprobed > 0, weights[all_queries, terms], 0)
        n_unprobed = np.maximum(n_unprobed - 1, 0)
        scores += term_weights[query_idx] * postings[terms[query_idx], candidate_idx]
        active = np.flatnonzero(scores > cutoffs[all_queries, n_unprobed][query_idx])
        query_idx = query_idx[active]
        candidate_idx = candidate_idx[active]
        scores = scores[active]
    return query_idx, candidate_idx, scores


def _search_shard(block: pa.Table, shard: pa.Table, width: int, k: int) -> pa.Table:
    shard = shard.sort_by("id")
    weights = to_padded_matrix(block["vector"], width)
    postings = to_padded_matrix(shard["vector"], width).T
    # float64 is fast and exact while sums stay below 2**53; otherwise fall back to Python integers.
    score_bound = 2 * width * int(np.abs(weights).max()) * int(np.abs(postings).max())
    dtype = np.float64 if score_bound < 2**53 else object
    weights = weights.astype(dtype)
    postings = np.ascontiguousarray(postings, dtype)
    query_ids = block["id"].to_numpy()
    ids = shard["id"].to_numpy()

    hits = []
    for start in range(0, len(weights), _QUERIES_PER_BATCH):
        batch = slice(start, start + _QUERIES_PER_BATCH)
        query_idx, hit_ids, scores = _scan_top_k(
            weights[batch], query_ids[batch], postings, ids, k, -score_bound - 1
        )
        hits.append(
            pa.table(
                [query_ids[batch][query_idx], hit_ids, scores.astype(np.int64)],
                _HITS_SCHEMA,
            )
        )
    return pa.concat_tables(hits)


def _scan_top_k(
    weights: np.ndarray,
    query_ids: np.ndarray,
    postings: np.ndarray,
    ids: np.ndarray,
    k: int,
    initial_threshold: int,
) -> tuple:
    """Scan candidates in id order, so later candidates must strictly exceed the k-th score.

    The first chunks are small to establish a pruning threshold early.
    """
    offsets = [0]
    while offsets[-1] < len(ids):
        offsets.append(
            offsets[-1] + min(_LONGEST_STRETCH, max(_FIRST_STRETCH, 2 * offsets[-1]))
        )
    thresholds = np.full(len(weights), initial_threshold, weights.dtype)
    top_hits = np.zeros(0, np.intp), ids[:0], thresholds[:0]
    for start, stop in pairwise(offsets):
        query_idx, candidate_idx, scores = max_score(
            weights, postings[:, start:stop], thresholds
        )
        hit_ids = ids[start + candidate_idx]
        not_self = hit_ids != query_ids[query_idx]
        query_idx, hit_ids, scores = (
            np.concatenate([old, new[not_self]])
            for old, new in zip(top_hits, (query_idx, hit_ids, scores))
        )
        order = np.lexsort((hit_ids, -scores.astype(np.int64), query_idx))
        ranks = (
            np.arange(len(order))
            - lengths_to_offsets(np.bincount(query_idx))[query_idx[order]]
        )
        top_hits = tuple(
            column[order[ranks < k]] for column in (query_idx, hit_ids, scores)
        )
        kth_idx = order[ranks == k - 1]
        thresholds[query_idx[kth_idx]] = scores[kth_idx]
    return top_hits

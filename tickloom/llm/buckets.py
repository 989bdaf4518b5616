"""All-pairs comparison within hash buckets of any size, without materialising the pairs.

Each bucket is split into blocks of bounded size, and each pair of blocks forms a tile processed by
one task. The first pass uses only compact codes to find members with a candidate match. The second
joins the full payload for those members only, verifies their pairs, and emits one row per linked
member.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
)

from tickloom.llm.batches import (
    expand_ranges,
    split_by_weight,
    run_starts,
    rebatch_by_group,
)
from tickloom.llm.components import union_edges
from tickloom.operators.skew import lookup_join
from tickloom.session import shuffle_partitions
from tickloom.storage import materialize

# Takes a record batch and returns a function mapping pairs of row indexes to a boolean mask.
PairPredicate = Callable[
    [pa.RecordBatch], Callable[[np.ndarray, np.ndarray], np.ndarray]
]

_TILE_KEYS = ("bucket", "first_block", "second_block")
_PAIRS_PER_BATCH = 8192


def link_within_buckets(
    members: DataFrame,
    payloads: DataFrame,
    prefilter: PairPredicate,
    verify: PairPredicate,
    block_rows: int,
) -> DataFrame:
    """Link pairs of members in the same bucket that pass `prefilter` and then `verify`.

    `members` has `bucket`, `id`, a binary `code`, `weight`, `load` (the fraction of a block's
    memory the member uses) and `settled` (pairs of two settled members are skipped). Extra columns
    are passed to both predicates; `verify` also receives `payload`, joined from `payloads` on `id`.

    The target block size is `block_rows`. Each member is replicated once per block in its bucket,
    so once a bucket has a tile for every task, blocks grow in size rather than in number, up to
    their memory limit.

    Returns rows of `id`, `other` and `n_links`. The (`id`, `other`) edges have the same connected
    components as the full set of links. Summing `n_links` for an id gives the total weight of the
    members linked to it.
    """

    def filter_candidates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in rebatch_by_group(batches, _TILE_KEYS, "code"):
            is_candidate = np.zeros(len(rows), bool)
            for left, right in _find_matching_pairs(rows, [prefilter]):
                is_candidate[left] = is_candidate[right] = True
            yield rows.filter(is_candidate)

    def link_candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in rebatch_by_group(batches, _TILE_KEYS, "payload"):
            ids = rows["id"].to_numpy()
            weights = rows["weight"].to_numpy().astype(np.int64)
            roots = np.arange(len(rows))
            n_links = np.zeros(len(rows), np.int64)
            for left, right in _find_matching_pairs(rows, [prefilter, verify]):
                np.add.at(n_links, left, weights[right])
                np.add.at(n_links, right, weights[left])
                union_edges(roots, left, right)
            links = pa.record_batch(
                {"id": ids, "other": ids[roots], "n_links": n_links}
            )
            yield links.filter(n_links > 0)

    tiled = _replicate_to_tiles(members, block_rows)
    candidates = _sort_by_tile(tiled.repartition(*_TILE_KEYS)).mapInArrow(
        filter_candidates, tiled.schema
    )
    with_payloads = lookup_join(materialize(candidates), payloads, ["id"], "inner")
    # The few remaining tiles are expensive and skewed in size, so range partitioning balances them
    # better than hash partitioning.
    repartitioned = _sort_by_tile(with_payloads.repartitionByRange(*_TILE_KEYS))
    return repartitioned.mapInArrow(
        link_candidates, "id long, other long, n_links long"
    )


def _replicate_to_tiles(members: DataFrame, block_rows: int) -> DataFrame:
    """Replicate each member to every tile that contains its block.

    Settled blocks are numbered last and are paired only with open (unsettled) blocks.
    """
    target_blocks = math.sqrt(2 * shuffle_partitions(members.sparkSession))
    rows_per_block = greatest(lit(block_rows), count("*") / target_blocks)

    def count_blocks(settled: bool) -> Column:
        condition = col("settled") == settled
        total_load = F.sum(when(condition, least("load", lit(1))))
        return ceil(greatest(total_load, count_if(condition) / rows_per_block)).cast(
            "int"
        )

    block_counts = (
        members.groupBy("bucket")
        .agg(count("*"), count_blocks(settled=False), count_blocks(settled=True))
        .toDF("bucket", "n", "n_open", "n_settled")
        .filter("n > 1 AND n_open > 0")
        .drop("n")
    )
    id_hash = F.hash("id")
    block = when(col("settled"), col("n_open") + pmod(id_hash, "n_settled"))
    n_tiles = col("n_open") + when(col("settled"), 0).otherwise(col("n_settled"))
    return (
        lookup_join(members, materialize(block_counts), ["bucket"], "inner")
        .withColumn("block", block.otherwise(pmod(id_hash, "n_open")))
        .withColumn("partner", explode(sequence(lit(0), n_tiles - 1)))
        .select(
            *members.drop("load", "settled").columns,
            least("block", "partner").alias("first_block"),
            greatest("block", "partner").alias("second_block"),
            "block",
        )
    )


def _sort_by_tile(tiled: DataFrame) -> DataFrame:
    return tiled.sortWithinPartitions(*_TILE_KEYS, "block", "id")


def _find_matching_pairs(
    rows: pa.RecordBatch, predicates: list[PairPredicate]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of row index pairs that satisfy all predicates.

    `rows` must contain complete, sorted tiles.
    """
    bucket, first, second, block = (
        rows[name].to_numpy() for name in (*_TILE_KEYS, "block")
    )
    tile_ends = _run_ends(run_starts(bucket, first, second))
    block_ends = _run_ends(run_starts(bucket, first, second, block))
    index = np.arange(len(rows))
    right_starts = np.where(first == second, index + 1, block_ends)
    pair_counts = tile_ends - right_starts
    bound_predicates = [predicate(rows) for predicate in predicates]
    for start, stop in split_by_weight(pair_counts, _PAIRS_PER_BATCH):
        left = np.repeat(index[start:stop], pair_counts[start:stop])
        right = expand_ranges(right_starts[start:stop], pair_counts[start:stop])
        for predicate in bound_predicates:
            mask = predicate(left, right)
            left, right = left[mask], right[mask]
        yield left, right


def _run_ends(is_start: np.ndarray) -> np.ndarray:
    return np.append(np.flatnonzero(is_start), len(is_start))[np.cumsum(is_start)]

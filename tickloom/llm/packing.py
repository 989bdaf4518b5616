"""Pack documents into training sequences with the minimum bin slack heuristic.

Each document is split into as many full windows as possible, and the remainder (its tail) is
buffered in a pool. The longest tail starts a new window, and a bitset subset-sum table over the
other tail lengths finds the multiset that best fills the remaining capacity. Backtracking gives the
count of each length, and that packing pattern is reused while the pool has enough tails. A tail is
split only if the best fill still leaves a large gap, as when most tails share a length that packs
poorly.

Documents are hash-partitioned by id and text. This single shuffle mixes sources and duplicates, so
every pool reflects the corpus's length distribution, and task retries are deterministic.
"""

import math
from bisect import bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    struct,
    substring,
    xxhash64,
)

from tickloom.llm.batches import (
    SLICE_BYTES,
    set_default_arrow_batch_size,
    split_by_weight,
    text_or_empty,
    value_byte_sizes,
)
from tickloom.llm.bpe import TOKEN_DTYPE, Encoder, Vocabulary
from tickloom.session import shuffle_partitions
from tickloom.storage import scanned_bytes

_NUMERIC_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_SEQUENCES_PER_TASK = 2**36
_SEQUENCES_PER_BATCH = 1024
# A task with less input than this has too few tails to pack efficiently.
_MIN_BYTES_PER_TASK = 2 * 2**20


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    tokens: bytes

    def part(self, start: int, stop: int) -> "_Piece":
        tokens = self.tokens[start * TOKEN_DTYPE.itemsize : stop * TOKEN_DTYPE.itemsize]
        length = len(tokens) // TOKEN_DTYPE.itemsize
        return self._replace(start=self.start + start, length=length, tokens=tokens)


class _TailPool:
    """Document tails indexed by length.

    `stock` counts the tails of each length; `lengths` lists available lengths in ascending order.
    """

    def __init__(self, tails: Iterable[_Piece]):
        self._tails = defaultdict(list)
        self.stock, self.lengths = Counter(), []
        for tail in tails:
            self.add(tail)

    def add(self, tail: _Piece) -> None:
        if not self.stock[tail.length]:
            insort(self.lengths, tail.length)
        self.stock[tail.length] += 1
        self._tails[tail.length].append(tail)

    def take(self, length: int) -> _Piece:
        self.stock[length] -= 1
        if not self.stock[length]:
            del self.lengths[bisect_right(self.lengths, length) - 1]
        return self._tails[length].pop()


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    window: int = 1024,
    separator_id: int = 0,
    pool_size: int = 16_384,
    max_slack: int = 32,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document, append `separator_id`, and pack its pieces into sequences.

    Returns one row per piece: `doc_id`, `start` (token offset within the document), `length`,
    `doc_tokens`, `sequence_id` (unique but not consecutive), `offset` within that sequence, and
    `tokens` (ids as little-endian 32-bit integers). A task buffers at most `pool_size` tails at a
    time, and splits a tail only to fill a gap of more than `max_slack` tokens.

    A null or empty text produces only the separator. Rows with a duplicate or null id are packed
    normally, tails of equal length are taken in hash order, other columns are ignored, and empty
    input gives empty output.
    """
    if window < 1 or pool_size < 1 or max_slack < 0:
        raise ValueError(
            "window and pool_size must be positive, and max_slack not negative"
        )
    separator = np.array([separator_id], TOKEN_DTYPE).tobytes()

    def tokenize_and_split(batches: Iterable[pa.RecordBatch]) -> Iterator[_Piece]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            for start, stop in split_by_weight(
                value_byte_sizes(batch["text"]), SLICE_BYTES
            ):
                rows = batch[start:stop]
                for doc_id, ids in zip(
                    rows["doc_id"].to_pylist(), encoder.encode(rows["text"])
                ):
                    n = len(ids) + 1
                    document = _Piece(
                        doc_id, 0, n, n, ids.values.to_numpy().tobytes() + separator
                    )
                    yield from (
                        document.part(pos, pos + window) for pos in range(0, n, window)
                    )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_id = TaskContext.get().partitionId() * _SEQUENCES_PER_TASK
        sequences = _fill_windows(
            tokenize_and_split(batches), window, pool_size, max_slack
        )
        yield from map(
            _to_record_batch,
            batched(enumerate(sequences, first_id), _SEQUENCES_PER_BATCH),
        )

    set_default_arrow_batch_size(docs.sparkSession)
    max_partitions = math.ceil(scanned_bytes(docs) / _MIN_BYTES_PER_TASK)
    n_partitions = max(1, min(shuffle_partitions(docs.sparkSession), max_partitions))
    columns = col(id_col).cast("long").alias("doc_id"), text_or_empty(text_col).alias(
        "text"
    )
    return (
        docs.select(*columns)
        .repartition(n_partitions, xxhash64("doc_id", "text"))
        .sortWithinPartitions(xxhash64("doc_id"), "doc_id", "text")
        .mapInArrow(
            pack_partition,
            ", ".join(f"{name} long" for name in _NUMERIC_COLUMNS) + ", tokens binary",
        )
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate the pieces from `pack_documents` into sequences padded to `window` tokens.

    Returns one row per sequence with `sequence_id`, `n_tokens` and `tokens`.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "tokens")))
    tokens = aggregate(
        sorted_pieces, lit(b""), lambda acc, piece: concat(acc, piece.tokens)
    )
    padding = np.full(window, pad_id, TOKEN_DTYPE).tobytes()
    return pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        substring(concat(tokens, lit(padding)), 1, len(padding)).alias("tokens"),
    )


def find_best_fill(
    available: Mapping[int, int], lengths: Sequence[int], capacity: int
) -> Counter[int]:
    """Return the piece counts by length that best fill `capacity` without exceeding it.

    `lengths` are the keys of `available` in ascending order. Bit `s` of `reachable` is set if some
    multiset sums to `s`. Long pieces are tried first, which saves the short ones for later gaps.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length in reversed(lengths[: bisect_right(lengths, capacity)]):
        history.append((length, reachable))
        remaining = min(available[length], capacity // length)
        group_size = 1
        while remaining:
            group_size = min(group_size, remaining)
            reachable |= (reachable << group_size * length) & capacity_mask
            remaining = remaining - group_size
            group_size = 2 * group_size
        if reachable >> capacity:
            break

    target_sum = reachable.bit_length() - 1
    counts = Counter()
    for length, prev_reachable in reversed(history):
        while not (prev_reachable >> target_sum) & 1:
            counts[length] += 1
            target_sum -= length
    return counts


def _fill_windows(
    pieces: Iterable[_Piece], window: int, pool_size: int, max_slack: int
) -> Iterator[list[_Piece]]:
    tails: list[_Piece] = []
    for piece in pieces:
        if piece.length == window:
            yield [piece]
            continue
        tails.append(piece)
        if len(tails) == pool_size:
            yield from _drain_pool(_TailPool(tails), window, max_slack)
            tails = []
    yield from _drain_pool(_TailPool(tails), window, max_slack)


def _drain_pool(pool: _TailPool, window: int, max_slack: int) -> Iterator[list[_Piece]]:
    while pool.lengths:
        longest_tail = pool.take(pool.lengths[-1])
        pattern = find_best_fill(pool.stock, pool.lengths, window - longest_tail.length)
        pieces = [longest_tail, *map(pool.take, pattern.elements())]
        slack = window - sum(piece.length for piece in pieces)
        if slack > max_slack and pool.lengths:
            tail = pool.take(pool.lengths[-1])
            pool.add(tail.part(slack, tail.length))
            yield [*pieces, tail.part(0, slack)]
            continue
        yield pieces
        pattern[longest_tail.length] += 1
        for _ in range(min(pool.stock[length] // n for length, n in pattern.items())):
            yield list(map(pool.take, pattern.elements()))


def _to_record_batch(sequences: Iterable[tuple[int, list[_Piece]]]) -> pa.RecordBatch:
    numeric_rows, tokens = [], []
    for sequence_id, pieces in sequences:
        offset = 0
        for doc_id, start, length, doc_tokens, token_bytes in pieces:
            numeric_rows.append(
                (doc_id, start, length, doc_tokens, sequence_id, offset)
            )
            tokens.append(token_bytes)
            offset += length
    columns = [pa.array(column, pa.int64()) for column in zip(*numeric_rows)]
    return pa.record_batch(
        [*columns, pa.array(tokens, pa.binary())], [*_NUMERIC_COLUMNS, "tokens"]
    )

"""Sharding with a fixed set of virtual slots.

Each record id hashes permanently to one of thousands of slots. Only the small slot-to-shard map
changes, and each update is stored as a new version. Shards are balanced by byte size. Rebalancing
keeps data movement close to the minimum, even when the shard count changes.
"""

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    length,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
)

from tickloom.llm.batches import bytes_or_empty, lengths_to_offsets
from tickloom.sources.outputs import resolve_current_path, next_version, save_table

# The map has one row per slot and is broadcast, so this bounds its size.
MAX_SLOTS = 2**18
RECORD_OVERHEAD = 16
_UNASSIGNED = -1


@dataclass(frozen=True)
class SlotMap:
    """Each virtual slot's shard, with its byte size and row count when the map was built."""

    version: int
    shards: np.ndarray
    sizes: np.ndarray
    counts: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SlotMap":
        """Load the latest map at `path`, or a specific version if `path` is a version directory."""
        table = (
            spark.read.parquet(resolve_current_path(spark, path))
            .toArrow()
            .sort_by("virtual_slot")
        )
        columns = (table[name].to_numpy() for name in ("shard", "n_bytes", "n_rows"))
        return cls(table["version"][0].as_py(), *columns)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the map as a DataFrame. `first_position` is a slot's row offset in its shard."""
        order = np.argsort(self.shards, kind="stable")
        row_offsets = lengths_to_offsets(self.counts[order])[:-1]
        shard_starts = np.searchsorted(self.shards[order], self.shards[order])
        first_positions = np.empty_like(row_offsets)
        first_positions[order] = row_offsets - row_offsets[shard_starts]
        columns = {
            "version": np.full(len(order), self.version, np.int32),
            "virtual_slot": np.arange(len(order), dtype=np.int32),
            "shard": self.shards.astype(np.int32),
            "n_bytes": self.sizes,
            "n_rows": self.counts,
            "first_position": first_positions,
        }
        return spark.createDataFrame(pa.table(columns))


def record_size(text_col: str = "text") -> Column:
    """Return the text's UTF-8 byte length (0 if null) plus a fixed per-record overhead."""
    return length(bytes_or_empty(text_col)).cast("long") + RECORD_OVERHEAD


def update_slot_map(
    docs: DataFrame,
    path: str,
    n_shards: int,
    *,
    n_slots: int = 8192,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> SlotMap:
    """Compute slot sizes for `docs` and save a balanced map as the next version at `path`.

    If a map already exists, it is rebalanced and its slot count overrides `n_slots`.
    """
    spark = docs.sparkSession
    version = next_version(spark, path)
    shards = (
        SlotMap.load(spark, path).shards
        if version > 1
        else np.full(n_slots, _UNASSIGNED)
    )
    if not 1 <= n_shards <= len(shards) <= MAX_SLOTS:
        raise ValueError(f"need 1 <= shards <= slots <= {MAX_SLOTS}")
    slot_stats = (
        docs.select(_hash_to_slot(id_col, text_col, len(shards)), record_size(text_col))
        .toDF("slot", "size")
        .groupBy("slot")
        .agg(F.sum("size"), count("*"))
        .toArrow()
    )
    slots, *totals = (column.to_numpy() for column in slot_stats.columns)
    sizes, counts = np.zeros((2, len(shards)), np.int64)
    sizes[slots], counts[slots] = totals
    slot_map = SlotMap(version, rebalance(shards, sizes, n_shards), sizes, counts)
    save_table(slot_map.to_frame(spark).coalesce(1), path)
    return slot_map


def assign_shards(
    docs: DataFrame,
    slot_map: SlotMap,
    *,
    numbered: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add `virtual_slot`, `shard` and, if `numbered`, the row's `position` in its shard.

    Existing columns with those names are replaced. Assignment needs no shuffle, and numbering sorts
    only within slots. Positions are contiguous from 0 for the rows the map was built from. Rows with
    the same id share a slot and get consecutive positions; rows with a null id are hashed by text.
    Empty input produces empty output.
    """
    added_cols = ["virtual_slot", "shard", *["position"] * numbered]
    slot_lookup = slot_map.to_frame(docs.sparkSession).withColumnRenamed(
        "first_position", "position"
    )
    join_condition = _hash_to_slot(id_col, text_col, len(slot_map.shards)) == col(
        "virtual_slot"
    )
    assigned = docs.drop(*added_cols).join(
        broadcast(slot_lookup.select(added_cols)), join_condition
    )
    if not numbered:
        return assigned
    slot_window = Window.partitionBy("virtual_slot").orderBy(id_col)
    return assigned.withColumn(
        "position", col("position") + row_number().over(slot_window) - 1
    )


def write_shards(
    docs: DataFrame,
    slot_map: SlotMap,
    path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Write Parquet partitioned by shard. Multiple tasks can write a shard, split by slot range."""
    assigned = assign_shards(
        docs, slot_map, numbered=False, id_col=id_col, text_col=text_col
    )
    sort_cols = ("shard", "virtual_slot", id_col)
    sorted_docs = assigned.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    sorted_docs.write.parquet(path, partitionBy="shard")


def rebalance(shards: np.ndarray, sizes: np.ndarray, n_shards: int) -> np.ndarray:
    """Return each slot's shard after moving excess slots off overloaded and removed shards.

    Released and new slots are assigned, largest first, to the least-loaded shard. A final pass moves
    slots to shards that are still underloaded. Empty slots are assigned round-robin to spread future
    records evenly.
    """
    shards = np.where(shards < n_shards, shards, _UNASSIGNED)
    is_assigned = shards != _UNASSIGNED
    loads = np.bincount(shards[is_assigned], sizes[is_assigned], n_shards)
    target_load = sizes.sum() / n_shards
    largest_first = np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes)]
    for slot in largest_first[is_assigned[largest_first]]:
        if loads[shards[slot]] - sizes[slot] >= target_load:
            loads[shards[slot]] -= sizes[slot]
            shards[slot] = _UNASSIGNED

    load_heap = sorted(zip(loads.tolist(), range(n_shards)))
    for slot in largest_first[shards[largest_first] == _UNASSIGNED]:
        load, shards[slot] = load_heap[0]
        heapq.heapreplace(load_heap, (load + int(sizes[slot]), int(shards[slot])))
    empty_slots = np.flatnonzero(shards == _UNASSIGNED)
    shards[empty_slots] = np.arange(len(empty_slots)) % n_shards
    _shift_smallest_slots(shards, sizes, largest_first, n_shards)
    return shards


def _shift_smallest_slots(
    shards: np.ndarray, sizes: np.ndarray, largest_first: np.ndarray, n_shards: int
):
    """Move each shard's smallest slot to the least-loaded shard, in descending order of load.

    A move is skipped if it would leave the destination larger than the source. This pass is needed
    because slots in a large table have similar sizes: every existing shard can be less than one slot
    over the target load, and so release nothing, while a new shard is still empty.
    """
    loads = np.bincount(shards, sizes, n_shards)
    smallest_slots = dict(zip(shards[largest_first].tolist(), largest_first.tolist()))
    dest = loads.argmin()
    for source, slot in sorted(
        smallest_slots.items(), key=lambda item: -loads[item[0]]
    ):
        if loads[dest] + sizes[slot] <= loads[source] - sizes[slot]:
            shards[slot] = dest
            loads[[source, dest]] += -sizes[slot], sizes[slot]
            dest = loads.argmin()


def _hash_to_slot(id_col: str, text_col: str, n_slots: int) -> Column:
    hashed = when(col(id_col).isNull(), xxhash64(text_col)).otherwise(xxhash64(id_col))
    return pmod(hashed, lit(n_slots)).cast("int")

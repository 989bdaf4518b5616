import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import index_by_id, documents, read_sample_rows
from tests.support import physical_plan, to_dicts, sample_dir, to_sorted_tuples
from tickloom.llm import queries
from tickloom.llm.sharding import (
    SlotMap,
    assign_shards,
    rebalance,
    update_slot_map,
    write_shards,
)


def assert_contiguous_positions(rows, position_col):
    counts = Counter(row["shard"] for row in rows)
    expected = sorted(
        (shard, n) for shard, count in counts.items() for n in range(count)
    )
    assert sorted((row["shard"], row[position_col]) for row in rows) == expected


def test_query_balances_bytes_across_forty_shards(spark):
    result = index_by_id(queries.shard_assignments(spark, sample_dir("sf0.01")))
    shard_sizes = Counter()
    for doc in read_sample_rows("documents", "sf0.01"):
        row = result[doc["doc_id"]]
        data = doc["text"].encode()
        assert (row["size"], row["text_crc32"]) == (len(data) + 16, zlib.crc32(data))
        shard_sizes[row["shard"]] += row["size"]
    assert sorted(shard_sizes) == list(range(40)) and max(
        shard_sizes.values()
    ) < 1.01 * min(shard_sizes.values())
    assert_contiguous_positions(result.values(), "slot")


def test_rebalance_data_movement_is_near_minimal():
    sizes = np.random.default_rng(0).integers(500, 1500, 4096)
    before = rebalance(np.full(4096, -1), sizes, 10)
    assert (rebalance(before, sizes, 10) == before).all()
    for n_shards, min_moved_fraction in [(11, 1 / 11), (9, 1 / 10)]:
        after = rebalance(before, sizes, n_shards)
        shard_sizes = np.bincount(after, sizes)
        assert (
            len(shard_sizes) == n_shards
            and shard_sizes.max() < 1.01 * shard_sizes.mean()
        )
        assert sizes[after != before].sum() < 1.02 * min_moved_fraction * sizes.sum()


@pytest.mark.parametrize("n_shards", [40, 100, 1000])
def test_rebalance_fills_new_shard_when_slot_sizes_are_similar(n_shards):
    sizes = np.random.default_rng(0).integers(9990, 10_010, 8192)
    before = rebalance(np.full(len(sizes), -1), sizes, n_shards)
    after = rebalance(before, sizes, n_shards + 1)
    assert np.ptp(np.bincount(after, sizes, n_shards + 1)) < 2 * sizes.max()
    assert set(after[after != before]) == {n_shards}
    assert (rebalance(after, sizes, n_shards + 1) == after).all()


def test_slot_map_updates_are_versioned(spark, tmp_path):
    docs = documents(spark, [(n, "x" * n) for n in range(300)])
    path = str(tmp_path / "map")
    first = update_slot_map(docs, path, 3, n_slots=64)
    second = update_slot_map(docs, path, 4)
    assert (first.version, second.version, len(second.shards)) == (1, 2, 64)
    assert set(second.shards[second.shards != first.shards]) == {3}
    first_version_path = min((tmp_path / "map").glob("version=*"))
    assert (SlotMap.load(spark, str(first_version_path)).shards == first.shards).all()

    write_shards(docs, SlotMap.load(spark, path), str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assigned_df = assign_shards(docs, second)
    assert to_sorted_tuples(written_df, "doc_id", "shard") == to_sorted_tuples(
        assigned_df, "doc_id", "shard"
    )


def test_assigns_null_duplicate_and_oversized_rows(spark, tmp_path):
    duplicates = [(n, "same") for n in range(3, 40)]
    rows = [(None, None), (None, ""), *[(1, "é")] * 5, (2, "x" * 10**6), *duplicates]
    docs = documents(spark, rows)
    slot_map = update_slot_map(docs, str(tmp_path), 4)
    assignments = to_dicts(assign_shards(docs, slot_map))
    assert slot_map.sizes.sum() == sum(
        len((text or "").encode()) + 16 for _, text in rows
    )
    assert len(assignments) == len(rows) and {
        row["first_position"] for row in assignments
    } == {"mine"}
    assert_contiguous_positions(assignments, "position")


def test_null_id_rows_are_distributed_by_text(spark, tmp_path):
    docs = documents(spark, [(n if n % 3 else None, f"{n:04d}") for n in range(1200)])
    assignments = to_dicts(
        assign_shards(docs, update_slot_map(docs, str(tmp_path), 12))
    )
    assert max(Counter(row["shard"] for row in assignments).values()) <= 101
    assert_contiguous_positions(assignments, "position")


def test_query_does_not_shuffle_text_column(spark):
    plan = physical_plan(queries.shard_assignments(spark, sample_dir("sf0.001")))
    (shuffled_columns,) = re.findall(
        r"Exchange hashpartitioning.*\n.*Project \[(.*)\]", plan
    )
    assert not any(
        re.fullmatch(r"text#\d+", column) for column in shuffled_columns.split(", ")
    )


def test_empty_table_produces_complete_slot_map(spark, tmp_path):
    slot_map = update_slot_map(documents(spark, []), str(tmp_path), 4)
    assert np.bincount(slot_map.shards).tolist() == [2048] * 4
    assert assign_shards(documents(spark, []), slot_map).collect() == []

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tests.support import make_df, to_sorted_tuples
from tickloom.schemas import LONG, STRING, schema
from tickloom.sources.outputs import AppendTable, KeyedTable, SnapshotTable, save_table
from tickloom.sources.tables import Table
from tickloom.storage import Location, materialize, scratch_folder, short_lived_scratch

PAIRS = Table("pairs", schema(key=STRING, n=LONG))


def pairs(spark, **values):
    return make_df(spark, PAIRS, [{"key": key, "n": n} for key, n in values.items()])


def test_save_replaces_table_without_deleting_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("someone else's file")
    first_snapshot = save_table(pairs(spark, a=1), str(tmp_path))
    save_table(pairs(spark, b=2), str(tmp_path), partition_by="key")
    assert to_sorted_tuples(PAIRS.read(spark, str(tmp_path))) == [("b", 2)]
    assert to_sorted_tuples(first_snapshot) == [("a", 1)]
    assert len(SnapshotTable(spark, str(tmp_path), PAIRS.columns).superseded()) == 1
    assert (tmp_path / "notes.txt").exists()


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), PAIRS.columns, ["key"])
    table.upsert(pairs(spark, a=1), "first")
    failing_df = spark.range(0, 4, 1, 4).selectExpr(
        "string(id) AS key", "IF(id < 3, id, raise_error('lost')) AS n"
    )
    with pytest.raises(PySparkException, match="lost"):
        table.upsert(failing_df, "second")
    assert (
        to_sorted_tuples(table.read())
        == to_sorted_tuples(PAIRS.read(spark, str(tmp_path)))
        == [("a", 1)]
    )
    table.upsert(pairs(spark, a=2), "second")
    assert to_sorted_tuples(table.read()) == [("a", 2)]


def test_append_is_idempotent_per_batch(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "table"), PAIRS.columns)
    assert table.read().dtypes == [("key", "string"), ("n", "bigint")]
    for batch_id in ("first", "second", "first"):
        table.append(pairs(spark, a=1), batch_id)
    assert to_sorted_tuples(table.read()) == [("a", 1), ("a", 1)]


def test_upsert_updates_inserts_and_deletes_by_key(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), PAIRS.columns, ["key"])
    table.upsert(pairs(spark, a=5, b=5, c=5), "first")
    table.upsert(pairs(spark, a=1, b=0, d=1), "second", remove="n = 0")
    table.upsert(pairs(spark, a=5, b=5, c=5), "first")
    assert to_sorted_tuples(table.read()) == [("a", 1), ("c", 5), ("d", 1)]


def test_upsert_keeps_highest_version_regardless_of_write_order(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), PAIRS.columns, ["key"], version="n")
    table.upsert(pairs(spark, a=2, b=None), "first")
    table.upsert(pairs(spark, a=1, b=1), "second")
    assert to_sorted_tuples(table.read()) == [("a", 2), ("b", 1)]


def test_partition_is_compacted_after_commit_threshold(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        PAIRS.columns,
        ["key"],
        partition_by="key",
        compact_after=3,
    )
    for n in range(4):
        table.upsert(pairs(spark, a=n, **{f"k{n}": n}), f"batch-{n}")
    assert to_sorted_tuples(table.read()) == [
        ("a", 3),
        ("k0", 0),
        ("k1", 1),
        ("k2", 2),
        ("k3", 3),
    ]
    superseded_partitions = [path.rpartition("_")[2] for path in table.superseded()]
    assert superseded_partitions == [f"batch-{n}/key=a" for n in range(3)]
    assert [path.name for path in tmp_path.glob("*_compacted/key=*")] == ["key=a"]
    input_files = " ".join(table.read().inputFiles())
    assert not any(path in input_files for path in table.superseded())


def test_generic_reader_merges_upserts_before_and_after_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), PAIRS.columns, ["key"], partition_by="key")
    table.upsert(pairs(spark, a=5, b=5, c=5), "first")
    table.upsert(pairs(spark, a=1, b=0), "second", remove="n = 0")
    assert to_sorted_tuples(PAIRS.read(spark, str(tmp_path))) == [("a", 1), ("c", 5)]
    table.compact()
    assert to_sorted_tuples(PAIRS.read(spark, str(tmp_path))) == [("a", 1), ("c", 5)]


def test_commit_is_superseded_once_all_its_partitions_are_compacted(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), PAIRS.columns, ["key"], partition_by="key")
    for batch_id in ("first", "second"):
        table.upsert(pairs(spark, a=1, b=2), batch_id)
    table.compact()
    assert [path.rpartition("_")[2] for path in table.superseded()] == ["first"]


def test_rejects_table_missing_required_column(spark, tmp_path):
    save_table(pairs(spark, a=1).drop("n"), str(tmp_path))
    with pytest.raises(ValueError, match="lacks required columns: n$"):
        PAIRS.read(spark, str(tmp_path))


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(pairs(spark, a=1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(checkpoint_dir.removeprefix("file:") in path for path in files)


def test_short_lived_scratch_deletes_only_dirs_created_in_its_scope(spark):
    outer_dir = scratch_folder(spark, "kept")
    with short_lived_scratch():
        scoped_dir = scratch_folder(spark, "removed")
    assert [Location(spark, path).exists() for path in (outer_dir, scoped_dir)] == [
        True,
        False,
    ]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(cluster_session, "rows")

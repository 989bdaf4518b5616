"""Parquet output tables with atomic append, overwrite and upsert.

Each write is staged in a hidden directory and renamed into place on completion, so readers never
see a partial write and a crash leaves the table unchanged. Like streaming checkpoints, this
requires a file system with atomic renames and a single writer per table. A write may carry a batch
name; already committed batches are skipped, which makes micro-batch replays idempotent. This module
never deletes data: `superseded` lists the directories that a retention job may expire.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from tickloom.functions.times import utc_date
from tickloom.operators.cleaning import get_latest_versions, with_day
from tickloom.operators.skew import Transform, fits_broadcast, lookup_join
from tickloom.schemas import BOOLEAN, LONG, extend_schema
from tickloom.storage import Location, empty_frame, materialize


class _Commit(NamedTuple):
    """A commit directory named `<prefix>=<number>_<batch>`."""

    prefix: str
    number: int
    batch: str

    @property
    def name(self) -> str:
        return f"{self.prefix}={self.number:010d}_{self.batch}"


class _OutputTable:
    """Base class for tables stored as one subdirectory per committed write."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: StructType,
        partition_by: str | None = None,
        compression: str | None = None,
    ):
        self.spark = spark
        self.root = Location(spark, path)
        self.columns = columns
        self.partition_by = partition_by
        self.compression = compression

    def _write(self, df: DataFrame, name: str) -> str:
        def write_parquet(path: str) -> None:
            df.write.parquet(
                path, partitionBy=self.partition_by, compression=self.compression
            )

        return _publish(self.root, name, write_parquet)

    def _read(self, path: str | None) -> DataFrame:
        if path is None:
            return empty_frame(self.spark, self.columns)
        return (
            self.spark.read.schema(self.columns)
            .parquet(path)
            .selectExpr(*self.columns.names)
        )

    def _scan(self, paths: Sequence[str], read_schema: StructType) -> DataFrame:
        if not paths:
            return empty_frame(self.spark, read_schema)
        return (
            self.spark.read.schema(read_schema)
            .option("basePath", self.root.path)
            .parquet(*paths)
        )


class AppendTable(_OutputTable):
    """An append-only table, readable by any Parquet reader or file stream."""

    def holds(self, batch: str) -> bool:
        return (self.root / f"batch={batch}").exists()

    def append(self, df: DataFrame, batch: str) -> None:
        if self.holds(batch):
            _drain_batch(df)
        else:
            self._write(df.selectExpr(*self.columns.names), f"batch={batch}")

    def read(self) -> DataFrame:
        return self._read(self.root.path if self.root.exists() else None)

    def read_batches(self, prefix: str) -> DataFrame:
        """Read the batches whose names start with `prefix`."""
        batch_paths = [
            f"{self.root.path}/{name}" for name in self.root.glob(f"batch={prefix}*")
        ]
        return self._scan(batch_paths, self.columns).selectExpr(*self.columns.names)


class SnapshotTable(_OutputTable):
    """A versioned table where each write is a full overwrite."""

    def replace(self, df: DataFrame, batch: str = "") -> None:
        if batch and batch in {
            version.batch for version in _list_commits(self.root, "version")
        }:
            _drain_batch(df)
        else:
            self._write(df, _next_commit(self.root, "version", batch).name)

    def read(self) -> DataFrame:
        return self._read(_latest_version_path(self.root))

    def superseded(self) -> list[str]:
        return [
            f"{self.root.path}/{commit.name}"
            for commit in _list_commits(self.root, "version")[:-1]
        ]


class KeyedTable(_OutputTable):
    """A merge-on-read table with one row per key, where upsert cost scales with the changed rows.

    Changes are appended as deltas, and reads deduplicate to the latest row per key: the one with
    the highest `version` column, if configured, with ties going to the last write. Every
    `compact_after` commits, each partition whose deltas are at least as large as its base is
    compacted into one directory. The key must determine the partition, which is either the
    `partition_by` column or the UTC date of the timestamp column `day_of`.
    """

    _COMPACTED = "compacted"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: StructType,
        key: Sequence[str],
        *,
        version: str | None = None,
        partition_by: str | None = None,
        day_of: str | None = None,
        compact_after: int = 30,
    ):
        super().__init__(spark, path, columns, "day" if day_of else partition_by)
        self.key = list(key)
        self.version = version
        self.day_of = day_of
        self.compact_after = compact_after

    @classmethod
    def found_at(
        cls, spark: SparkSession, path: str, file_schema: StructType
    ) -> "KeyedTable | None":
        """Open the table at `path`, or return None if `file_schema` has no upsert metadata."""
        if "_commit" not in file_schema.names:
            return None
        data_fields = [
            field
            for field in file_schema
            if field.name not in ("_commit", "_removed", "commit")
        ]
        return cls(
            spark,
            path,
            StructType(data_fields),
            **json.loads(file_schema["_commit"].metadata["layout"]),
        )

    def exists(self) -> bool:
        return bool(self._commits())

    def holds(self, batch: str) -> bool:
        return bool(self.root.glob(f"commit=*_{batch}"))

    def upsert(self, df: DataFrame, batch: str, remove: str = "false") -> None:
        """Upsert `df`, which must have one row per key. Rows matching `remove` delete their key."""
        if self.holds(batch):
            _drain_batch(df)
        elif self._commit(df, batch, remove).number % self.compact_after == 0:
            self._fold(
                [
                    paths
                    for paths in self._live_partitions()
                    if self._is_outweighed(paths)
                ]
            )

    def read(
        self, where: Column | None = None, needed: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows. Partitions with a single commit are not shuffled.

        `where` prunes the scan before deduplication, so it must not reject a version of a key
        while accepting an older one. If `needed`, a DataFrame of key columns, is given, the scan is
        also semi-joined against it.
        """
        if needed is not None and not fits_broadcast(needed):
            needed = materialize(needed.distinct())

        def apply_filters(df: DataFrame) -> DataFrame:
            df = df if where is None else df.filter(where)
            return (
                df
                if needed is None
                else lookup_join(df, needed, needed.columns, "left_semi")
            )

        return self._resolve(self._live_partitions(), apply_filters)

    def compact(self) -> None:
        """Compact every partition that has deltas. Other partitions are not rewritten."""
        self._fold([paths for paths in self._live_partitions() if len(paths) > 1])

    def superseded(self) -> list[str]:
        """List directories superseded by compaction. The last batch is kept to detect replays."""
        live_paths = {path for paths in self._live_partitions() for path in paths}
        retained_commits = [
            commit.name for commit in self._commits() if commit.batch != self._COMPACTED
        ][-1:]
        paths_by_commit = {commit.name: [] for commit in self._commits()}
        for folder in self._folders():
            paths_by_commit[folder.partition("/")[0]].append(
                f"{self.root.path}/{folder}"
            )
        superseded_paths = []
        for commit, paths in paths_by_commit.items():
            if commit not in retained_commits:
                commit_dirs = [f"{self.root.path}/{commit}"]
                superseded_paths += (
                    commit_dirs
                    if live_paths.isdisjoint(paths)
                    else sorted(set(paths) - live_paths)
                )
        return superseded_paths

    def _resolve(
        self, partitions: list[list[str]], apply_filters: Transform = lambda df: df
    ) -> DataFrame:
        file_schema = extend_schema(self.columns, _commit=LONG, _removed=BOOLEAN)
        single_commit_paths = [paths[0] for paths in partitions if len(paths) == 1]
        multi_commit_paths = [
            path for paths in partitions if len(paths) > 1 for path in paths
        ]
        order_cols = [self.version, "_commit"] if self.version else ["_commit"]
        latest_df = apply_filters(
            self._scan(single_commit_paths, file_schema)
        ).unionByName(
            get_latest_versions(
                apply_filters(self._scan(multi_commit_paths, file_schema)),
                self.key,
                *order_cols,
            ),
            allowMissingColumns=True,
        )
        return latest_df.filter("NOT _removed").selectExpr(*self.columns.names)

    def _is_outweighed(self, paths: list[str]) -> bool:
        delta_bytes = sum(Location(self.spark, path).size() for path in paths[1:])
        return delta_bytes > 0 and delta_bytes >= Location(self.spark, paths[0]).size()

    def _fold(self, partitions: list[list[str]]) -> None:
        if partitions:
            self._commit(self._resolve(partitions), self._COMPACTED, remove="false")

    def _commit(self, df: DataFrame, batch: str, remove: str) -> _Commit:
        commit = _next_commit(self.root, "commit", batch)
        # Store the layout in column metadata so that any reader can merge the files.
        layout = {
            "key": self.key,
            "version": self.version,
            "partition_by": self.partition_by,
        }
        commit_number = lit(commit.number).cast("long")
        changes_df = df.select(
            *self.columns.names,
            *([utc_date(self.day_of).alias("day")] if self.day_of else []),
            commit_number.alias("_commit", metadata={"layout": json.dumps(layout)}),
            expr(remove).alias("_removed"),
        )
        self._write(changes_df, commit.name)
        return commit

    def _commits(self) -> list[_Commit]:
        return _list_commits(self.root, "commit")

    def _folders(self) -> list[str]:
        partition_glob = f"/{self.partition_by}=*" if self.partition_by else ""
        return self.root.glob(f"commit=*{partition_glob}")

    def _live_partitions(self) -> list[list[str]]:
        """List each partition's data directories, starting from its latest compaction."""
        paths_by_partition = defaultdict(list)
        for folder in self._folders():
            commit, _, partition = folder.partition("/")
            if commit.endswith(f"_{self._COMPACTED}"):
                paths_by_partition[partition].clear()
            paths_by_partition[partition].append(f"{self.root.path}/{folder}")
        return list(paths_by_partition.values())


def save_table(
    df: DataFrame,
    path: str,
    partition_by: str | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Overwrite the table at `path` with `df` and return a DataFrame that reads the saved data.

    `compression` overrides the session's Parquet codec.
    """
    table = SnapshotTable(df.sparkSession, path, df.schema, partition_by, compression)
    table.replace(df)
    return table.read()


def save_by_day(df: DataFrame, path: str) -> DataFrame:
    """Call `save_table`, partitioning by an added `day` column, the UTC date of `ts`."""
    return save_table(with_day(df), path, partition_by="day")


def save_version(
    spark: SparkSession, path: str, write_fn: Callable[[str], None]
) -> str:
    """Publish the output of `write_fn` as a new version at `path` and return its directory."""
    root = Location(spark, path)
    return _publish(root, _next_commit(root, "version").name, write_fn)


def next_version(spark: SparkSession, path: str) -> int:
    """Return the next version number at `path`, starting from 1."""
    return _next_commit(Location(spark, path), "version").number


def resolve_current_path(spark: SparkSession, path: str) -> str:
    """Return the latest version's directory, or `path` itself if it is unversioned."""
    return _latest_version_path(Location(spark, path)) or path


def _list_commits(root: Location, prefix: str) -> list[_Commit]:
    names = root.glob(f"{prefix}={'[0-9]' * 10}_*")
    parts = [name.removeprefix(f"{prefix}=").split("_", 1) for name in names]
    return [_Commit(prefix, int(number), batch) for number, batch in parts]


def _next_commit(root: Location, prefix: str, batch: str = "") -> _Commit:
    commits = _list_commits(root, prefix)
    return _Commit(prefix, commits[-1].number + 1 if commits else 1, batch)


def _latest_version_path(root: Location) -> str | None:
    versions = _list_commits(root, "version")
    return f"{root.path}/{versions[-1].name}" if versions else None


def _publish(root: Location, name: str, write_fn: Callable[[str], None]) -> str:
    staging_dir = root / f"_pending-{uuid.uuid4().hex}"
    target_dir = root / name
    write_fn(staging_dir.path)
    staging_dir.rename(target_dir)
    return target_dir.path


def _drain_batch(df: DataFrame) -> None:
    """Fully consume a replayed batch, because a stateful stream only commits its state then."""
    df.write.format("noop").mode("append").save()

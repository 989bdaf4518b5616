"""Hadoop file system access, scratch directories and DataFrame size estimates."""

import posixpath
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_SCOPED_SCRATCH_DIRS: ContextVar[list["Location"] | None] = ContextVar(
    "short_lived_scratch", default=None
)


class Location:
    """A file or directory on any Hadoop file system accessible to the session."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, posixpath.join(self.path, name))

    def exists(self) -> bool:
        return self._fs.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._hadoop_path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._hadoop_path).getLength()

    def glob(self, pattern: str) -> list[str]:
        """Return sorted relative paths matching `pattern`; empty if this is not a directory."""
        if not self._fs.isDirectory(self._hadoop_path):
            return []
        matches = self._fs.globStatus((self / pattern)._hadoop_path)
        if not matches:
            return []
        # Fetch a single "{path,path}" string from the JVM to avoid two Py4J calls per match.
        paths = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            matches
        )
        listing = getattr(
            self.spark._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)
        base_dir = paths[0].toString().rsplit("/", pattern.count("/") + 1)[0]
        return sorted(f",{listing[1:-1]}".split(f",{base_dir}/")[1:])

    def make_folder(self) -> None:
        self._fs.mkdirs(self._hadoop_path)

    def rename(self, target: "Location") -> None:
        """Rename this directory to `target`, which must not already exist."""
        if target.exists() or not self._fs.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"could not move {self.path} to {target.path}")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a scratch directory under the shared checkpoint directory and return its path.

    It is deleted when the enclosing `short_lived_scratch` block exits, or on application exit if
    there is no such block.
    """
    scratch_dir = (
        Location(spark, _checkpoint_root(spark)) / f"{prefix}-{uuid.uuid4().hex}"
    )
    scratch_dir.make_folder()
    scoped_dirs = _SCOPED_SCRATCH_DIRS.get()
    if scoped_dirs is None:
        scratch_dir._fs.deleteOnExit(scratch_dir._hadoop_path)
    else:
        scoped_dirs.append(scratch_dir)
    return scratch_dir.path


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Delete this block's scratch directories on exit, so that streams do not accumulate them."""
    scoped_dirs: list[Location] = []
    token = _SCOPED_SCRATCH_DIRS.set(scoped_dirs)
    try:
        yield
    finally:
        _SCOPED_SCRATCH_DIRS.reset(token)
        for scratch_dir in scoped_dirs:
            scratch_dir._fs.delete(scratch_dir._hadoop_path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to shared scratch space and read it back, so the result survives executor loss."""
    spark = df.sparkSession
    path = f"{scratch_folder(spark, 'rows')}/data"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with `schema` that the optimizer recognises as empty."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.range(0).limit(0).selectExpr(*null_exprs)


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df`, which Spark uses to plan broadcast joins."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def scanned_bytes(df: DataFrame) -> int:
    """Sum the stored sizes of the distinct tables `df` scans; unknown sizes count as very large."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    scans = {
        scan.semanticHash(): scan for scan in map(leaves.apply, range(leaves.size()))
    }
    return sum(int(scan.stats().sizeInBytes()) for scan in scans.values())


def is_plain_scan(df: DataFrame) -> bool:
    """Check whether `df` only scans files and projects columns, so its size estimate is reliable."""
    plan = df._jdf.queryExecution().optimizedPlan()
    return (
        plan.child() if plan.nodeName() == "Project" else plan
    ).nodeName() == "LogicalRelation"


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickloom-"))
    return sc.getCheckpointDir()

"""SparkSession builder with recommended defaults, and accessors for the library's configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SYMBOL_CONF = "spark.tickloom.defaultSymbol"
HOT_KEY_ROWS_CONF = "spark.tickloom.hotKeyRows"
BATCH_BYTES_CONF = "spark.tickloom.batchBytes"
SMALL_TASK_BYTES_CONF = "spark.tickloom.smallTaskBytes"

_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has column statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Without this, a small cached micro-batch is written as one file per shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Recording the Python call site of every column expression slows each micro-batch down.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. Tuning and time zone do not affect results."""
    builder = SparkSession.builder.appName("tickloom")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**_RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def default_symbol(spark: SparkSession) -> str:
    """Return the symbol assigned to messages without a key."""
    return spark.conf.get(DEFAULT_SYMBOL_CONF, "ZQX1")


def hot_key_rows(spark: SparkSession) -> int:
    """Return the row count above which a skewed key is worth splitting across tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS_CONF, "250000"))


def batch_bytes(spark: SparkSession) -> int:
    """Return the input byte limit per micro-batch (default: 16 MiB per core)."""
    default_bytes = spark.sparkContext.defaultParallelism * 16 * 2**20
    return int(spark.conf.get(BATCH_BYTES_CONF, str(default_bytes)))


def small_task_bytes(spark: SparkSession) -> int:
    """Return the on-disk input bytes per task for stages with high row fan-out (default: 2 MiB)."""
    return int(spark.conf.get(SMALL_TASK_BYTES_CONF, str(2 * 2**20)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS_CONF))


@contextmanager
def partition_per_core(spark: SparkSession) -> Iterator[None]:
    """Temporarily use one shuffle partition per core, unless the count is explicitly configured.

    Stateful streams cannot coalesce small partitions, so Spark's default of 200 rarely suits them.
    """
    if spark.conf.get(_SHUFFLE_PARTITIONS_CONF, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_PARTITIONS_CONF, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_PARTITIONS_CONF)


def broadcast_threshold(spark: SparkSession) -> int:
    """The session's `spark.sql.autoBroadcastJoinThreshold` in bytes; negative if disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()

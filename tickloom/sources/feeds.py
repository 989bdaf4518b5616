"""Streaming sources and sinks backed by a Parquet directory or a Kafka topic."""

import posixpath
from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession

from tickloom.session import batch_bytes
from tickloom.sources.outputs import AppendTable
from tickloom.sources.tables import BAR_MESSAGES, Table
from tickloom.storage import Location

# By default, a file stream skips files more than a week older than the newest one it has seen.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}

_MAX_TOPIC_PARTITIONS = 2**16
_MESSAGE_BYTES = 128


@dataclass(frozen=True)
class Folder:
    """A feed backed by a directory of Parquet files with the same schema, or by a single file.

    Publish a multi-file batch atomically by renaming a subdirectory into place, as `send` does.
    """

    path: str
    table: Table = BAR_MESSAGES

    @classmethod
    def recorded(cls, table: Table, data_dir: str) -> "Folder":
        """Create a feed for `table` under `data_dir`."""
        return cls(table.path(data_dir), table)

    def create(self, spark: SparkSession) -> None:
        Location(spark, self.path).make_folder()

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all currently available files as a batch DataFrame."""
        reader = spark.read.schema(self.table.columns).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(self.path)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream all rows in size-limited micro-batches, which may split a published batch."""
        return self._stream(spark, maxBytesPerTrigger=batch_bytes(spark))

    def stream_in_order(self, spark: SparkSession) -> DataFrame:
        """Stream all rows without splitting or reordering published batches across micro-batches.

        File modification times do not reflect row order, so each micro-batch reads all pending
        batches in full.
        """
        return self._stream(spark)

    def stream_new(self, spark: SparkSession, checkpoint_path: str) -> DataFrame:
        """Stream only the files added after `checkpoint_path` was first used.

        Pre-existing files are marked as processed in the checkpoint without being read.
        """
        checkpoint_dir = Location(spark, checkpoint_path)
        if not (checkpoint_dir / "started").exists() and not checkpoint_dir.glob(
            "commits/[0-9]*"
        ):
            noop_writer = self._stream(spark).writeStream.foreachBatch(
                lambda batch_df, batch_id: None
            )
            noop_writer = noop_writer.option(
                "checkpointLocation", checkpoint_path
            ).trigger(availableNow=True)
            noop_writer.start().awaitTermination()
            (checkpoint_dir / "started").make_folder()
        return self.stream(spark)

    def send(self, batch_df: DataFrame, batch_id: str) -> None:
        """Append a batch atomically with exactly-once semantics."""
        AppendTable(batch_df.sparkSession, self.path, self.table.columns).append(
            batch_df, batch_id
        )

    def _stream(self, spark: SparkSession, **rate_limits: int) -> DataFrame:
        path = self.path
        self.table.check(spark.read.option("recursiveFileLookup", True), path)
        if Location(spark, path).is_file():
            # A file stream requires a directory or a glob, so convert a single file path to a glob.
            parent, filename = posixpath.split(path)
            path = posixpath.join(parent, "{" + filename + "}")
        options = {
            "recursiveFileLookup": True,
            **NO_FILE_AGE_LIMIT_OPTIONS,
            **rate_limits,
        }
        return (
            spark.readStream.schema(self.table.columns).options(**options).parquet(path)
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic of bar messages keyed by symbol. Requires Spark's Kafka connector."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def create(self, spark: SparkSession) -> None:
        """Do nothing; the broker auto-creates the topic on first use."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream all retained messages from the earliest offset."""
        return self._subscribe(spark, "earliest")

    def stream_in_order(self, spark: SparkSession) -> DataFrame:
        """Delegate to `stream`, which reads in offset order and so preserves per-key ordering."""
        return self.stream(spark)

    def stream_new(self, spark: SparkSession, checkpoint_path: str) -> DataFrame:
        """Stream messages sent after the job first started; Spark checkpoints the initial offsets."""
        return self._subscribe(spark, "latest")

    def send(self, batch_df: DataFrame, batch_id: str) -> None:
        """Send a batch with at-least-once semantics, the connector's strongest guarantee."""
        to_kafka_records(batch_df).write.format("kafka").options(
            **self._options("topic")
        ).save()

    def read_options(self, spark: SparkSession) -> dict[str, str]:
        """Return reader options that limit batch size and split hot partitions across cores."""
        return {
            "maxOffsetsPerTrigger": str(max(1, batch_bytes(spark) // _MESSAGE_BYTES)),
            "minPartitions": str(spark.sparkContext.defaultParallelism),
            **self._options("subscribe"),
        }

    def _subscribe(self, spark: SparkSession, starting_offsets: str) -> DataFrame:
        reader = spark.readStream.format("kafka").option(
            "startingOffsets", starting_offsets
        )
        return from_kafka_records(reader.options(**self.read_options(spark)).load())

    def _options(self, topic_option: str) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            topic_option: self.name,
            **self.options,
        }


@dataclass(frozen=True)
class ConsoleSink:
    """A sink that prints the first `n_rows` messages of each batch instead of sending them."""

    n_rows: int = 20

    def send(self, batch_df: DataFrame, batch_id: str) -> None:
        decoded_df = batch_df.selectExpr("symbol", "string(payload) AS payload")
        decoded_df.show(self.n_rows, truncate=False)


Feed = Folder | KafkaTopic
Target = Feed | ConsoleSink


def resolve_feed(uri: str) -> Feed:
    """Return a `KafkaTopic` for `kafka://servers/topic?option=value&...`, otherwise a `Folder`."""
    if not uri.startswith("kafka://"):
        return Folder(uri)
    endpoint, _, query_string = uri.removeprefix("kafka://").partition("?")
    servers, _, topic = endpoint.partition("/")
    if not servers or not topic:
        raise ValueError(f"expected kafka://servers/topic, got {uri}")
    return KafkaTopic(servers, topic, dict(parse_qsl(query_string)))


def resolve_target(uri: str) -> Target:
    """Return a `ConsoleSink` if `uri` is 'console', otherwise delegate to `resolve_feed`."""
    return ConsoleSink() if uri == "console" else resolve_feed(uri)


def to_kafka_records(messages_df: DataFrame) -> DataFrame:
    """Convert messages to Kafka records keyed by symbol."""
    return messages_df.selectExpr("binary(symbol) AS key", "payload AS value")


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to messages.

    Each key maps to one partition, so `msg_id` increases monotonically per key. Producers of
    unkeyed messages must write to a single partition to get the same guarantee.
    """
    return records_df.selectExpr(
        f"offset * {_MAX_TOPIC_PARTITIONS} + partition AS msg_id",
        "string(key) AS symbol",
        "timestamp AS received_at",
        "value AS payload",
    )

"""Input table definitions, schemas and readers."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import ArrayType, DataType, StructType

from tickloom.operators.cleaning import with_day, with_parsed_time
from tickloom.schemas import (
    BINARY,
    COEFFICIENT_FIELDS,
    DATE,
    DOUBLE,
    LONG,
    PRICES,
    STRING,
    TIMESTAMP,
    VALUE_FIELDS,
    extend_schema,
    schema,
)
from tickloom.session import default_symbol
from tickloom.sources.outputs import KeyedTable, resolve_current_path
from tickloom.storage import Location, empty_frame


@dataclass(frozen=True)
class Table:
    """Definition of a Parquet table, stored in a data directory as `<name>.parquet`."""

    name: str
    columns: StructType
    optional: tuple[str, ...] = ()

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def check(self, reader: DataFrameReader, path: str) -> StructType:
        """Validate that the files at `path` have all required columns and return their schema."""
        file_schema = _read_parquet_schema(reader, path) or self.columns
        required_cols = [
            name for name in self.columns.names if name not in self.optional
        ]
        require_columns(file_schema.names, required_cols, f"the table at {path}")
        return file_schema

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the current rows of a plain Parquet, snapshot or keyed table with this schema.

        Missing optional columns are read as null; missing required columns raise a `ValueError`.
        """
        path = resolve_current_path(spark, path)
        if keyed_table := KeyedTable.found_at(
            spark, path, self.check(spark.read, path)
        ):
            return keyed_table.read().to(self.columns)
        return (
            spark.read.schema(self.columns)
            .parquet(path)
            .selectExpr(*self.columns.names)
        )

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read this table from a data directory."""
        return self.read(spark, self.path(data_dir))


TICKS = Table(
    "ticks",
    schema(
        tick_id=LONG,
        symbol=STRING,
        ts=TIMESTAMP,
        received_at=TIMESTAMP,
        price=DOUBLE,
        size=LONG,
    ),
)
VENDOR_POLLS = Table(
    "vendor_polls",
    schema(
        poll_id=LONG,
        symbol=STRING,
        polled_at=TIMESTAMP,
        bars=ArrayType(schema(ts=TIMESTAMP, **VALUE_FIELDS)),
    ),
)
BAR_HISTORY = Table(
    "bar_history",
    schema(bar_id=LONG, symbol=STRING, ts=TIMESTAMP, **VALUE_FIELDS),
    optional=("bar_id",),
)
BAR_MESSAGES = Table(
    "bar_messages",
    schema(msg_id=LONG, symbol=STRING, received_at=TIMESTAMP, payload=BINARY),
)
PREDICTIONS = Table(
    "predictions",
    schema(
        pred_id=LONG,
        symbol=STRING,
        ts_text=STRING,
        **VALUE_FIELDS,
        predicted_price=DOUBLE,
    ),
    optional=("volume", "predicted_price"),
)
TYPED_PREDICTIONS = Table(
    "predictions", extend_schema(PREDICTIONS.columns, ts=TIMESTAMP, day=DATE)
)
SAVED_MODELS = Table(
    "saved_models",
    schema(
        model_id=LONG,
        symbol=STRING,
        saved_at=TIMESTAMP,
        **COEFFICIENT_FIELDS,
        n_train=LONG,
    ),
    optional=("model_id", "symbol", "saved_at", "n_train"),
)
ALERT_RULES = Table(
    "alert_rules",
    schema(
        rule_id=LONG,
        symbol=STRING,
        side=STRING,
        threshold=DOUBLE,
        valid_from=TIMESTAMP,
        valid_to=TIMESTAMP,
    ),
)
CHAT_LOG = Table(
    "chat_log",
    schema(
        entry_id=LONG,
        session_id=LONG,
        agent=STRING,
        logged_at=TIMESTAMP,
        role=STRING,
        content=STRING,
    ),
)

ALL_TABLES = (
    TICKS,
    VENDOR_POLLS,
    BAR_HISTORY,
    BAR_MESSAGES,
    PREDICTIONS,
    SAVED_MODELS,
    ALERT_RULES,
    CHAT_LOG,
)


def require_columns(
    actual_cols: Iterable[str], required_cols: Iterable[str], source: str
) -> None:
    """Raise a `ValueError` listing any required columns missing from `source`."""
    available_cols = set(actual_cols)
    missing_cols = [name for name in required_cols if name not in available_cols]
    if missing_cols:
        raise ValueError(f"{source} lacks required columns: {', '.join(missing_cols)}")


def read_store(spark: SparkSession, path: str, **extra_fields: DataType) -> DataFrame:
    """Read a prediction store that scoring may not have written to yet.

    The store is the union of the data saved at `path` and all batches appended there by scoring. A
    missing or empty store returns no rows. The price columns and a time column, either `ts_text` or
    an already parsed `ts`, are required. Missing volume and prediction columns are read as null,
    and a missing symbol column is filled with the default symbol. The partition column `day` and
    any `extra_fields` are included if the store has them.
    """
    root = Location(spark, path)
    if not root.exists():
        return empty_frame(spark, PREDICTIONS.columns)
    snapshot_path = resolve_current_path(spark, path)
    target_schema = extend_schema(TYPED_PREDICTIONS.columns, **extra_fields)
    if not root.glob("batch=*") or snapshot_path == path and not root.glob("*.parquet"):
        return _read_store_part(spark, snapshot_path, target_schema)
    if snapshot_path == path:
        snapshot_path = f"{path}/*.parquet"

    def ensure_day_column(df: DataFrame) -> DataFrame:
        return df if "day" in df.columns else with_day(with_parsed_time(df))

    appended_df = ensure_day_column(
        _read_store_part(spark, f"{path}/batch=*", target_schema, basePath=path)
    )
    return ensure_day_column(
        _read_store_part(spark, snapshot_path, target_schema)
    ).unionByName(appended_df, allowMissingColumns=True)


def _read_store_part(
    spark: SparkSession, path: str, target_schema: StructType, **options: str
) -> DataFrame:
    file_schema = _read_parquet_schema(spark.read.options(**options), path)
    if file_schema is None:
        return empty_frame(spark, PREDICTIONS.columns)
    time_col = "ts" if "ts" in file_schema.names else "ts_text"
    require_columns(file_schema.names, (time_col, *PRICES), f"the store at {path}")
    column_names = {*PREDICTIONS.columns.names, *file_schema.names}
    read_schema = StructType(
        [field for field in target_schema if field.name in column_names]
    )
    df = (
        spark.read.options(**options)
        .schema(read_schema)
        .parquet(path)
        .selectExpr(*read_schema.names)
    )
    return (
        df
        if "symbol" in file_schema.names
        else df.fillna({"symbol": default_symbol(spark)})
    )


def _read_parquet_schema(reader: DataFrameReader, path: str) -> StructType | None:
    """Return the schema of the Parquet files at `path`, or None if there are no files."""
    try:
        return reader.parquet(path).schema
    except AnalysisException as error:
        # Match on the message: an empty streaming sink reports it under a different error class.
        if "Unable to infer schema" not in str(error):
            raise
        return None

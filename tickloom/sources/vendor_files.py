"""Read vendor history files (CSV or JSON Lines) into the bar history schema."""

import csv
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import compress
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    json_object_keys,
    min_by,
    monotonically_increasing_id,
)

from tickloom.schemas import PRICES, STRING, schema
from tickloom.session import default_symbol
from tickloom.sources.tables import BAR_HISTORY, require_columns
from tickloom.storage import empty_frame

# Maps vendor column names to internal column names.
VENDOR_COLUMNS = {
    "Id": "bar_id",
    "Ticker": "symbol",
    "Datetime": "ts",
    "Open": "open",
    "High": "high",
    "Low": "low",
    "Close": "close",
    "Volume": "volume",
}
FILE_FORMATS = ("csv", "json")

_READ_OPTIONS = {"header": "true", "timeZone": "UTC"}
_VENDOR_COLUMN_TYPES = {
    vendor_col: BAR_HISTORY.columns[target_col].dataType
    for vendor_col, target_col in VENDOR_COLUMNS.items()
}
_REQUIRED_COLUMNS = [
    vendor_col
    for vendor_col, target_col in VENDOR_COLUMNS.items()
    if target_col in ("ts", *PRICES)
]


def read_vendor_files(
    spark: SparkSession,
    paths: Sequence[str],
    file_format: str,
    options: Mapping[str, str],
) -> DataFrame:
    """Read bars from vendor files, with unparseable values as null.

    Each file's CSV header or JSON keys are validated separately. A missing timestamp or price
    column raises a `ValueError` naming the file and the column. Files without a ticker column use
    the default symbol.
    """
    options = {**_READ_OPTIONS, **options}
    lines = spark.read.text(_escape_globs(paths)).selectExpr(
        "_metadata.file_path AS file", "value"
    )
    lines = lines.filter("trim(value) != ''")
    columns_by_file = (
        _read_csv_headers(lines, options)
        if file_format == "csv"
        else _read_json_keys(lines)
    )
    files_by_columns = defaultdict(list)
    for file, column_names in sorted(columns_by_file.items()):
        require_columns(column_names, _REQUIRED_COLUMNS, f"the file {unquote(file)}")
        files_by_columns[column_names].append(unquote(file))

    bars = empty_frame(spark, BAR_HISTORY.columns)
    for column_names, files in files_by_columns.items():
        read_schema = schema(
            **{name: _VENDOR_COLUMN_TYPES.get(name, STRING) for name in column_names}
        )
        raw_df = spark.read.load(
            _escape_globs(files), file_format, read_schema, **options
        )
        renamed_df = raw_df.to(schema(**_VENDOR_COLUMN_TYPES)).toDF(
            *VENDOR_COLUMNS.values()
        )
        fallback_symbol = "" if "Ticker" in column_names else default_symbol(spark)
        bars = bars.union(renamed_df.fillna({"symbol": fallback_symbol}))
    return bars


def _read_csv_headers(
    lines: DataFrame, options: Mapping[str, str]
) -> dict[str, tuple[str, ...]]:
    headers_df = (
        lines.filter("_metadata.file_block_start = 0")
        .withColumn("place", monotonically_increasing_id())
        .groupBy("file")
        .agg(min_by("value", "place"))
    )
    separator = options.get("sep", options.get("delimiter", ","))
    return {
        file: tuple(next(csv.reader([header], delimiter=separator)))
        for file, header in headers_df.collect()
    }


def _read_json_keys(lines: DataFrame) -> dict[str, tuple[str, ...]]:
    """Map each file to the vendor columns present in any of its records."""
    presence_aggs = [bool_or(array_contains("keys", name)) for name in VENDOR_COLUMNS]
    presence_df = (
        lines.withColumn("keys", json_object_keys("value"))
        .groupBy("file")
        .agg(*presence_aggs)
    )
    return {
        file: tuple(compress(VENDOR_COLUMNS, mask))
        for file, *mask in presence_df.collect()
    }


def _escape_globs(paths: Sequence[str]) -> list[str]:
    """Escape glob metacharacters so that Spark treats the paths literally."""
    return [re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths]

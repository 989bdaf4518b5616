"""Helpers for building small tables and comparing results."""

import io
import json
import math
import os
import time
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tickloom import session
from tickloom.sources.tables import ALL_TABLES, Table

NAN, INF = math.nan, math.inf
MONDAY_10AM = datetime(2025, 11, 3, 10, tzinfo=UTC)

# Force small test tables through the code paths for hot keys and large tables.
LARGE_SCALE_CONF = {
    session.HOT_KEY_ROWS_CONF: "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "8",
}


def sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def at(minutes: float = 0, **offsets: float) -> datetime:
    """Return a timestamp offset from 10:00 UTC on a fixed Monday."""
    return MONDAY_10AM + timedelta(minutes=minutes, **offsets)


def wire_time(timestamp: datetime) -> str:
    return timestamp.isoformat(sep=" ", timespec="seconds")


def values(close: float | None = 10.0, **overrides) -> dict:
    """Return OHLCV fields with every price set to `close`, unless overridden."""
    return {
        "open": close,
        "high": close,
        "low": close,
        "close": close,
        "volume": 100,
        **overrides,
    }


def bar(
    bar_id: int,
    minute: float,
    close: float | None = 10.0,
    symbol: str = "A",
    **overrides,
) -> dict:
    return {
        "bar_id": bar_id,
        "symbol": symbol,
        "ts": at(minute),
        **values(close, **overrides),
    }


def stored(
    pred_id: int,
    minute: float,
    close: float | None = 10.0,
    symbol: str = "A",
    **overrides,
) -> dict:
    row = {"pred_id": pred_id, "symbol": symbol, "ts_text": wire_time(at(minute))}
    return row | values(close, **overrides)


def make_message(
    msg_id: int,
    minute: float,
    close: float = 10.0,
    symbol: str | None = "A",
    **overrides,
) -> dict:
    payload = json.dumps(
        {"timestamp": wire_time(at(minute)), **values(close, **overrides)}
    ).encode()
    return {
        "msg_id": msg_id,
        "symbol": symbol,
        "received_at": at(minute + 1),
        "payload": payload,
    }


def make_tick(
    tick_id: int,
    minute: float,
    price: float | None = 10.0,
    delay: float = 0,
    **overrides,
) -> dict:
    timestamps = {"ts": at(minute), "received_at": at(minute + delay)}
    return {
        "tick_id": tick_id,
        "symbol": "A",
        **timestamps,
        "price": price,
        "size": 1,
        **overrides,
    }


def make_poll(poll_id: int, *bars: dict, symbol: str = "A") -> dict:
    return {
        "poll_id": poll_id,
        "symbol": symbol,
        "polled_at": at(poll_id),
        "bars": list(bars),
    }


def model(model_id: int, symbol: str = "A", **overrides) -> dict:
    """Build a saved model row that predicts no price change, unless coefficients are overridden."""
    weights = {
        "w_open": 0.0,
        "w_high": 0.0,
        "w_low": 0.0,
        "w_close": 1.0,
        "w_volume": 0.0,
    }
    row = {
        "model_id": model_id,
        "symbol": symbol,
        "saved_at": at(days=-1),
        "n_train": 30,
    }
    return {**row, "intercept": 0.0, **weights, **overrides}


def make_arrow_table(table: Table, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table.columns))


def make_df(spark: SparkSession, table: Table, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), table.columns)


def append_parquet_file(
    directory: Path | str, table: Table, rows: Iterable[dict], days_old: float = 0
) -> str:
    """Write `rows` to a new Parquet file in `directory` and return the directory path."""
    Path(directory).mkdir(parents=True, exist_ok=True)
    temp_file = Path(directory) / f".{uuid.uuid4().hex}.parquet"
    pq.write_table(make_arrow_table(table, rows), temp_file)
    if days_old:
        os.utime(temp_file, (time.time() - days_old * 86_400,) * 2)
    temp_file.rename(temp_file.with_name(temp_file.name.lstrip(".")))
    return str(directory)


def write_data_dir(directory: Path, rows_by_table: Mapping[str, Iterable[dict]]) -> str:
    """Write all standard tables to `directory`; those missing from `rows_by_table` are empty."""
    for table in ALL_TABLES:
        pq.write_table(
            make_arrow_table(table, rows_by_table.get(table.name, [])),
            table.path(directory),
        )
    return str(directory)


def read_rows(table: Table, data_dir: str) -> list[dict]:
    return pq.read_table(table.path(data_dir)).to_pylist()


def to_dicts(df: DataFrame) -> list[dict]:
    """Collect the rows as dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, selecting only `columns` if given."""
    rows = to_dicts(df.select(*columns) if columns else df)
    return sorted((tuple(row.values()) for row in rows), key=_nulls_first_key)


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for table in ALL_TABLES:
        connection.read_parquet(table.path(data_dir)).create_view(table.name)
    return connection


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def assert_same_rows(
    actual: DataFrame,
    expected: duckdb.DuckDBPyRelation | Sequence[dict],
    rel_tol: float = 1e-9,
) -> None:
    """Assert rows match, ignoring order. Doubles may differ by `rel_tol`, or by 1e-9 near zero."""
    if isinstance(expected, duckdb.DuckDBPyRelation):
        assert actual.columns == expected.columns
        expected = expected.to_arrow_table().to_pylist()
    sort_columns = sorted(
        actual.columns, key=lambda name: "double" in dict(actual.dtypes)[name]
    )

    def sort_rows(rows: Sequence[dict]) -> list[dict]:
        return sorted(
            rows, key=lambda row: _nulls_first_key([row[name] for name in sort_columns])
        )

    actual_rows = sort_rows(to_dicts(actual))
    expected_rows = sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row, rel_tol
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def _nulls_first_key(row: Sequence) -> list[tuple]:
    return [(value is not None, value) for value in row]


def _is_close(actual, expected, rel_tol: float) -> bool:
    if actual == expected:
        return True
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=rel_tol, abs_tol=1e-9)
    if isinstance(actual, dict) and isinstance(expected, dict):
        return actual.keys() == expected.keys() and all(
            _is_close(actual[k], expected[k], rel_tol) for k in actual
        )
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _is_close(*pair, rel_tol) for pair in zip(actual, expected)
        )
    return actual == expected

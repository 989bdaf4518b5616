import json
import os

import pytest

from tests.support import at, settings, to_sorted_tuples, wire_time
from tickloom.sources.tables import BAR_HISTORY
from tickloom.streaming.history_import import import_history

HEADER = "Id,Ticker,Datetime,Open,High,Low,Close,Volume"


@pytest.fixture
def run_import(spark, tmp_path):
    """Write a file to the source directory, run the import and return the full table."""

    def run(filename, *lines, mtime=None):
        (tmp_path / "files").mkdir(exist_ok=True)
        (tmp_path / "files" / filename).write_text("\n".join(lines))
        os.utime(tmp_path / "files" / filename, mtime and (mtime, mtime))
        import_history(
            spark,
            str(tmp_path / "files"),
            filename.split(".")[1],
            str(tmp_path / "bars"),
        )
        return BAR_HISTORY.read(spark, str(tmp_path / "bars"))

    return run


def test_imports_only_new_files_and_complete_rows(run_import, tmp_path):
    run_import(
        "monday.csv",
        HEADER,
        "1,a ,2025-11-03 05:00:00-05:00,1,2,0.5,1.5,3000000000",
        "2,A,2025-11-03 05:01:00-05:00,1,2,0.5,NaN,7",
        "3,A,2025-11-03 05:02:00-05:00,1,,0.5,1.5,7",
        "4,A,not a time,1,2,0.5,1.5,7",
    )
    bars = run_import("late.csv", HEADER, "5,A,2025-11-03 19:00:00-05:00,1,2,0.5,1.5,0")
    assert to_sorted_tuples(bars, "bar_id", "symbol", "ts", "volume") == [
        (1, "a ", at(0), 3_000_000_000),
        (5, "A", at(hours=14), 0),
    ]
    partitions = sorted(path.name for path in (tmp_path / "bars").glob("*/day=*"))
    assert partitions == ["day=2025-11-03", "day=2025-11-04"]


def test_imports_new_file_with_old_modification_time(run_import):
    run_import("new.csv", HEADER, "1,A,2025-11-03 10:00:00+00:00,1,1,1,1,1")
    bars = run_import(
        "old.csv", HEADER, "2,A,2001-11-05 10:00:00+00:00,1,1,1,1,1", mtime=10**9
    )
    assert to_sorted_tuples(bars, "bar_id") == [(1,), (2,)]


def test_parses_naive_timestamps_as_utc_regardless_of_session_time_zone(
    spark, run_import
):
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        bars = run_import("plain.csv", HEADER, "1,A,2025-11-03 10:00:00,1,1,1,1,1")
    assert to_sorted_tuples(bars, "ts") == [(at(0),)]


def test_csv_columns_are_resolved_by_name_and_ticker_is_optional(run_import):
    bars = run_import(
        "other.csv",
        "Datetime,Adj Close,Close,High,Low,Open,Volume",
        "2025-11-03 10:00:00+00:00,9,1.5,2,0.5,1,7",
    )
    assert to_sorted_tuples(bars) == [(None, "ZQX1", at(0), 1.0, 2.0, 0.5, 1.5, 7)]


def test_missing_field_in_first_json_record_drops_only_that_record(run_import):
    partial = {
        "Id": 1,
        "Ticker": "A",
        "Datetime": wire_time(at()),
        "Open": 1,
        "High": 1,
        "Low": 1,
    }
    complete = partial | {"Id": 2, "Close": 1, "Volume": 1}
    bars = run_import("bars.json", json.dumps(partial), json.dumps(complete))
    assert to_sorted_tuples(bars, "bar_id") == [(2,)]


@pytest.mark.parametrize(
    "name, line",
    [
        ("bars.csv", "Id,Open,High,Close"),
        ("bars.json", '{"Open": 1, "High": 1, "Close": null}'),
    ],
)
def test_rejects_files_missing_required_columns(run_import, name, line):
    with pytest.raises(ValueError, match="Datetime, Low$"):
        run_import(name, line)


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_validates_each_new_file_and_accepts_corrected_file(
    run_import, tmp_path, file_format
):
    def to_lines(record):
        if file_format == "json":
            return [json.dumps(record)]
        return [",".join(record), ",".join(map(str, record.values()))]

    no_close = {
        "Datetime": wire_time(at()),
        "Open": 1,
        "High": 1,
        "Low": 1,
        "Volume": 1,
    }
    run_import(f"a.{file_format}", *to_lines({"Id": 1, "Close": 2, **no_close}))
    (tmp_path / "files" / "b").write_text(
        "\n".join(to_lines({"Id": 2, "Close": 3, **no_close}))
    )
    with pytest.raises(
        ValueError, match=r"c \[1\]\.\w+ lacks required columns: Close$"
    ):
        run_import(f"c [1].{file_format}", *to_lines({"Id": 3, **no_close}))
    bars = run_import(
        f"c [1].{file_format}", *to_lines({**no_close, "Close": 4, "Id": 3})
    )
    assert to_sorted_tuples(bars, "bar_id", "close") == [(1, 2.0), (2, 3.0), (3, 4.0)]

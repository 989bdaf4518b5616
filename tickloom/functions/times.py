"""Timestamp arithmetic. All functions use UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

MICROS_PER_MINUTE = 60_000_000
MINUTES_PER_DAY = 1_440
MICROS_PER_DAY = MINUTES_PER_DAY * MICROS_PER_MINUTE

# The only timestamp format for messages and the prediction store: YYYY-MM-DD HH:MM:SS±HH:MM.
_WIRE_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d[+-]\d\d:\d\d\z"


def parse_wire_time(text: str) -> Column:
    """Parse a wire-format timestamp, returning null for other formats and invalid dates."""
    return expr(
        f"IF({text} RLIKE r'{_WIRE_TIME_PATTERN}', try_cast({text} AS TIMESTAMP), NULL)"
    )


def format_wire_time(ts: str) -> Column:
    """Convert a timestamp to the wire format with a +00:00 offset, truncated to whole seconds."""
    micros = f"unix_micros({ts}) - pmod(unix_micros({ts}), 1000000)"
    ts_ntz = (
        f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + ({micros}) * INTERVAL '0.000001' SECOND"
    )
    return expr(f"concat(CAST({ts_ntz} AS STRING), '+00:00')")


def truncate_to_seconds(ts: str) -> Column:
    """Truncate a timestamp to whole seconds."""
    return expr(
        f"timestamp_micros(unix_micros({ts}) - pmod(unix_micros({ts}), 1000000))"
    )


def utc_date(ts: str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return expr(
        f"date_from_unix_date(CAST({_interval_index(ts, MINUTES_PER_DAY)} AS INT))"
    )


def minute_of_day(ts: str) -> Column:
    """Return the number of whole minutes since midnight UTC."""
    return expr(f"CAST(pmod({_interval_index(ts, 1)}, {MINUTES_PER_DAY}) AS INT)")


def floor_time(ts: str, minutes: int | str) -> Column:
    """Round a timestamp down to the start of its epoch-aligned interval of length `minutes`."""
    return expr(
        f"timestamp_micros({_interval_index(ts, minutes)} * {_minutes_to_micros(minutes)})"
    )


def add_minutes(ts: str, minutes: int | str) -> Column:
    """Add a fixed number of minutes to a timestamp, unaffected by daylight saving time."""
    return expr(f"timestamp_micros(unix_micros({ts}) + {_minutes_to_micros(minutes)})")


def elapsed(start: str, end: str, unit_micros: int) -> Column:
    """Return the whole units elapsed from `start` to `end`, rounded toward negative infinity."""
    return expr(
        _floor_div(f"(unix_micros({end}) - unix_micros({start}))", str(unit_micros))
    )


def _minutes_to_micros(minutes: int | str) -> str:
    return f"(({minutes}) * {MICROS_PER_MINUTE}L)"


def _interval_index(ts: str, minutes: int | str) -> str:
    return _floor_div(f"unix_micros({ts})", _minutes_to_micros(minutes))


def _floor_div(dividend: str, divisor: str) -> str:
    return f"(({dividend} - pmod({dividend}, {divisor})) DIV {divisor})"

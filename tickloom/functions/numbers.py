"""Predicates and conversions for prices and volumes."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit


def is_finite(*values: str) -> Column:
    """Return true if none of the values is null, NaN or infinite. Never returns null."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    return expr(
        " AND ".join(f"{v} IS NOT NULL AND abs({v}) < double('inf')" for v in values)
    )


def is_positive(*values: str) -> Column:
    """Return true if all values are finite and greater than zero. Never returns null."""
    return expr(
        " AND ".join(
            f"{v} IS NOT NULL AND {v} > 0 AND abs({v}) < double('inf')" for v in values
        )
    )


def finite_or_null(value: str) -> Column:
    """Replace NaN and infinity with null."""
    return expr(f"IF(abs({value}) < double('inf'), {value}, NULL)")


def round_to_float32(value: str) -> Column:
    """Return the nearest 32-bit float as a double, e.g. 230.12 becomes 230.1199951171875."""
    return expr(f"CAST(CAST({value} AS FLOAT) AS DOUBLE)")


def int32_or_null(value: str) -> Column:
    """Return the value as a BIGINT if it fits in a signed 32-bit integer, otherwise null."""
    return expr(f"CAST(try_cast({value} AS INT) AS BIGINT)")


def direction(value: str, base: str, missing: str) -> Column:
    """Return 'up', 'down' or 'flat' for `value` versus `base`, or `missing` if either is null."""
    label = expr(f"""CASE WHEN {value} > {base} THEN 'up'
                 WHEN {value} < {base} THEN 'down'
                 WHEN {value} = {base} THEN 'flat' END""")
    return coalesce(label, lit(missing))


def basis_points(value: str, base: str) -> Column:
    """Return the relative change from `base` to `value` in basis points."""
    return expr(f"10000 * ({value} / {base} - 1)")

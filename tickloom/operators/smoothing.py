"""Exponential smoothing using window sums instead of a row-by-row loop."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tickloom.operators.skew import materialize_if_large

_MAX_BLOCK_ROWS = 1_024
_MAX_SCALE = 1e100
_SMALLEST_DOUBLE = math.ulp(0.0)


def with_decayed_sums(
    df: DataFrame, keys: Sequence[str], decays: Mapping[str, float]
) -> DataFrame:
    """Replace each column `u` in `decays` with `y`, where `y[t] = decay * y[t-1] + u[t]`.

    `df` must have `position`, a 1-based row number within each series. Within a block of rows,
    `y[j] = decay^j * sum(u[i] / decay^i for i <= j)` is a plain running sum; blocks are short
    enough that the powers do not overflow. Each block's total is propagated to later blocks until
    it decays below the smallest double, so the full history contributes to the result.
    """
    if not all(0 < decay < 1 for decay in decays.values()):
        raise ValueError(f"decays must lie strictly between 0 and 1: {dict(decays)}")
    block_size = min(
        _MAX_BLOCK_ROWS, math.ceil(math.log(1 / _MAX_SCALE, min(decays.values())))
    )
    n_carry_blocks = (
        math.ceil(math.log(_SMALLEST_DOUBLE, max(decays.values())) / block_size) + 1
    )

    def apply_decay(exponent: str) -> dict:
        return {
            u: expr(f"{u} * pow({decay!r}D, {exponent})") for u, decay in decays.items()
        }

    blocks = materialize_if_large(df).selectExpr(
        "*",
        f"(position - 1) DIV {block_size} AS _block",
        f"(position - 1) % {block_size} AS _step",
    )
    carry_totals = (
        blocks.withColumns(apply_decay(f"{block_size} - _step"))
        .groupBy(*keys, "_block")
        .agg(count("*").alias("_n_rows"), *[F.sum(u).alias(u) for u in decays])
        .filter(f"_n_rows = {block_size}")
        .withColumn("_skipped", expr(f"explode(sequence(0, {n_carry_blocks - 1}))"))
        .withColumns(apply_decay(f"{block_size} * _skipped"))
        .selectExpr(*keys, "_block + _skipped + 1 AS _block", "-1L AS _step", *decays)
    )
    cumulative_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy("_step")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        blocks.withColumns(apply_decay("-_step"))
        .unionByName(carry_totals, allowMissingColumns=True)
        .withColumns({u: F.sum(u).over(cumulative_window) for u in decays})
        .filter("_step >= 0")
        .withColumns(apply_decay("_step"))
        .drop("_block", "_step")
    )

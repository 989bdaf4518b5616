"""Build training sets by labelling each bar with the next close and splitting chronologically."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, log1p

from tickloom.functions.numbers import basis_points, is_positive
from tickloom.operators.cleaning import drop_incomplete
from tickloom.operators.series import RunningAggregate, Series

TEST_PERCENT = 20
SHAPE_FEATURES = ("body", "span", "activity")


def to_load_ordered_series(bars: DataFrame) -> Series:
    """Order each symbol's bars by time. Duplicate loads of a bar are kept, oldest version first."""
    return Series.of(bars, ["symbol"], ["ts", "bar_id"])


def with_target(series: Series) -> Series:
    """Add `target` and `target_ts` from the next row, regardless of gaps; null in the last row."""
    return series.with_next(target="close", target_ts="ts")


def label(history: DataFrame) -> DataFrame:
    """Label complete bars with the next complete bar's close as `target`; drop unlabelled rows."""
    return (
        with_target(to_load_ordered_series(drop_incomplete(history)))
        .rows()
        .filter("target IS NOT NULL")
    )


def split_series(series: Series, test_percent: int = TEST_PERCENT) -> DataFrame:
    """Label a series and add the `position` and `subset` columns.

    Each symbol's last `test_percent` of labelled rows, rounded up, are 'test' and the earlier ones
    'train', so a model is never evaluated on bars older than its training data.
    """
    if not 0 <= test_percent <= 100:
        raise ValueError(f"test_percent must lie between 0 and 100: {test_percent}")
    numbered = with_target(series).running(
        position=RunningAggregate("sum", "1"),
        _n_rows=RunningAggregate("sum", "1", "all"),
    )
    n_train = f"((_n_rows - 1) * {100 - test_percent}) DIV 100"
    return (
        numbered.rows()
        .filter("target IS NOT NULL")
        .withColumn("subset", expr(f"IF(position <= {n_train}, 'train', 'test')"))
        .drop("_n_rows")
    )


def label_and_split(history: DataFrame, test_percent: int = TEST_PERCENT) -> DataFrame:
    """Label the complete bars in `history` and split them into 'train' and 'test'."""
    return split_series(to_load_ordered_series(drop_incomplete(history)), test_percent)


def filter_tradable_bars(history: DataFrame) -> DataFrame:
    """Keep the bars for which returns are defined: positive prices and non-negative volume."""
    return history.filter(is_positive("open", "high", "low", "close")).filter(
        "volume >= 0"
    )


def shape_features() -> dict[str, Column]:
    """Return bar features that are independent of price level, so symbols can share a model."""
    return {
        "body": basis_points("close", "open"),
        "span": expr("10000 * (high - low) / close"),
        "activity": log1p("volume"),
    }

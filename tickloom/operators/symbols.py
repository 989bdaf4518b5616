"""Per-symbol operations on the bar history and the prediction store."""

from pyspark.sql import Column, DataFrame

from tickloom.operators.cleaning import (
    final_bars,
    last_stored,
    get_latest_versions,
    filter_valid_timestamps,
)
from tickloom.operators.series import Series
from tickloom.operators.skew import Transform, apply_with_shared_shuffle


def history_series(history: DataFrame) -> Series:
    """Return each symbol's final, complete bars as a time-ordered series."""
    return Series.of(history, ["symbol"], ["ts"], reduce=final_bars)


def get_latest_final_bars(history: DataFrame) -> DataFrame:
    """Return each symbol's latest bar among those whose final version is complete."""
    return apply_with_shared_shuffle(
        history,
        ["symbol"],
        lambda bars: get_latest_versions(final_bars(bars), ["symbol"], "ts"),
    )


def store_series(store: DataFrame, keep: Column) -> Series:
    """Return a time series per symbol of each stored bar's latest version, filtered by `keep`."""
    return Series.of(
        filter_valid_timestamps(store),
        ["symbol"],
        ["ts"],
        reduce=lambda df: last_stored(df).filter(keep),
        sized_by=store,
    )


def transform_store_by_symbol(
    store: DataFrame, transform: Transform, if_hot: Transform | None = None
) -> DataFrame:
    """Apply `transform` to the stored rows with valid timestamps, using one shuffle by symbol.

    See `apply_with_shared_shuffle`.
    """
    return apply_with_shared_shuffle(
        filter_valid_timestamps(store),
        ["symbol"],
        transform,
        if_hot=if_hot,
        sized_by=store,
    )

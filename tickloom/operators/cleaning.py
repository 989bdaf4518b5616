"""Cleaning and deduplication rules for bars, stored predictions and trades."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, desc, explode, row_number

from tickloom.functions.numbers import finite_or_null, is_finite, is_positive
from tickloom.functions.times import parse_wire_time, utc_date
from tickloom.schemas import BAR_KEY, BAR_VALUES


def drop_incomplete(bars: DataFrame) -> DataFrame:
    """Keep the bars whose OHLCV values are all finite."""
    return bars.filter(is_finite(*BAR_VALUES))


def nullify_non_finite(rows: DataFrame) -> DataFrame:
    """Replace NaN and infinity with null in every double column."""
    double_cols = [name for name, dtype in rows.dtypes if dtype == "double"]
    return rows.withColumns({name: finite_or_null(name) for name in double_cols})


def with_parsed_time(store: DataFrame) -> DataFrame:
    """Parse `ts_text` into `ts` (null if invalid), unless the `ts` column already exists."""
    if "ts" in store.columns:
        return store
    # The generator blocks predicate pushdown, so each string is parsed once, not once per filter.
    return store.withColumn("ts", explode(array(parse_wire_time("ts_text"))))


def filter_valid_timestamps(store: DataFrame) -> DataFrame:
    """Keep the stored predictions with a valid timestamp, replacing `ts_text` with `ts`."""
    return with_parsed_time(store).filter("ts IS NOT NULL").drop("ts_text")


def with_day(rows: DataFrame) -> DataFrame:
    """Add `day`, the UTC date of `ts`."""
    return rows.withColumn("day", utc_date("ts"))


def get_latest_versions(
    rows: DataFrame, keys: Sequence[str], *version_cols: str
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the highest `version_cols`.

    Spark applies the window group limit on both sides of the shuffle, so each task shuffles only
    one row per key, even if the key has many versions.
    """
    window = Window.partitionBy(*keys).orderBy(*map(desc, version_cols))
    ranked = rows.withColumn("_age", row_number().over(window))
    return ranked.filter("_age = 1").drop("_age")


def last_stored(rows: DataFrame) -> DataFrame:
    """Return the latest stored version of each bar in the output of `filter_valid_timestamps`."""
    return get_latest_versions(rows, BAR_KEY, "pred_id")


def final_bars(history: DataFrame) -> DataFrame:
    """Return the latest version of each history bar, dropping the bar if that is incomplete."""
    return drop_incomplete(get_latest_versions(history, BAR_KEY, "bar_id"))


def filter_valid_trades(ticks: DataFrame) -> DataFrame:
    """Keep the ticks with a finite positive price and a positive size."""
    return ticks.filter(is_positive("price")).filter("size > 0")

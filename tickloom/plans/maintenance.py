"""Migration and compaction of the prediction store. Neither job modifies its source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tickloom.functions.numbers import finite_or_null
from tickloom.functions.times import utc_date
from tickloom.operators.cleaning import (
    nullify_non_finite,
    filter_valid_timestamps,
    with_parsed_time,
)
from tickloom.operators.series import Series
from tickloom.operators.symbols import transform_store_by_symbol
from tickloom.schemas import BAR_KEY, BAR_VALUES
from tickloom.sources.outputs import save_by_day, save_table
from tickloom.sources.tables import PREDICTIONS, read_store
from tickloom.storage import scratch_folder

_STORED_VALUES = (*BAR_VALUES, "predicted_price")


def migrate_store(spark: SparkSession, store_path: str, target_path: str) -> DataFrame:
    """Overwrite `target_path` with a typed copy of the store, partitioned by UTC day.

    `position` numbers each symbol's rows by parsed timestamp, since the stored strings do not sort
    chronologically. Rows with invalid timestamps are written as is to `<target_path>/invalid_times`.
    """
    store_df = read_store(spark, store_path)
    invalid_df = with_parsed_time(store_df).filter("ts IS NULL").drop("ts", "day")
    save_table(invalid_df, f"{target_path}/invalid_times")
    series = Series.of(
        filter_valid_timestamps(store_df),
        ["symbol"],
        ["ts", "pred_id"],
        sized_by=store_df,
    )
    typed_df = nullify_non_finite(series.numbered().rows()).select(
        "pred_id",
        "symbol",
        "ts",
        utc_date("ts").alias("day"),
        "position",
        *_STORED_VALUES,
    )
    return save_table(typed_df, target_path, partition_by="day")


def collapse_versions(rows: DataFrame) -> DataFrame:
    """Return the latest version of each bar, with counts of versions and distinct finite closes."""
    latest_aggs = [
        expr("max(pred_id) AS pred_id"),
        *[expr(f"max_by({name}, pred_id) AS {name}") for name in _STORED_VALUES],
    ]
    per_close_df = rows.groupBy(
        *BAR_KEY, finite_or_null("close").alias("finite_close")
    ).agg(
        *latest_aggs,
        expr("count(*) AS n_versions"),
        expr("min(pred_id) AS first_pred_id"),
    )
    return per_close_df.groupBy(*BAR_KEY).agg(
        *latest_aggs,
        expr("sum(n_versions) AS n_versions"),
        expr("min(first_pred_id) AS first_pred_id"),
        expr("count(finite_close) AS n_closes"),
    )


def compact_store(spark: SparkSession, store_path: str, target_path: str) -> DataFrame:
    """Overwrite `target_path` with the store deduplicated by bar and partitioned by UTC day."""
    compacted_df = transform_store_by_symbol(
        read_store(spark, store_path), collapse_versions
    )
    return save_by_day(compacted_df, target_path).drop("day")


def migrate_prediction_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the store to a typed, date-partitioned table, numbered chronologically per symbol."""
    return migrate_store(
        spark, PREDICTIONS.path(data_dir), scratch_folder(spark, "store")
    )


def compact_prediction_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the store, keeping the latest version of each bar."""
    return compact_store(
        spark, PREDICTIONS.path(data_dir), scratch_folder(spark, "store")
    )

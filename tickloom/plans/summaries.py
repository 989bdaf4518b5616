"""Aggregate views of the prediction store."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    collect_list,
    desc,
    expr,
    row_number,
    sort_array,
    struct,
)

from tickloom.functions.numbers import is_finite
from tickloom.functions.times import minute_of_day, utc_date
from tickloom.operators.cleaning import (
    last_stored,
    nullify_non_finite,
    filter_valid_timestamps,
    with_day,
)
from tickloom.operators.ranking import interpolated_quantiles, value_distribution
from tickloom.operators.symbols import transform_store_by_symbol
from tickloom.sources.tables import PREDICTIONS

PRICE_BANDS = (0, 1, 5, 10, 20, 50, 100, 200, 500, 1000)


def summarize_days(store_df: DataFrame) -> DataFrame:
    """Compute summary statistics per symbol and UTC day, including duplicate versions of a bar."""

    def aggregate_daily(df: DataFrame) -> DataFrame:
        bars_df = df.groupBy("symbol", "ts").agg(
            expr("count(*) AS n_rows"),
            expr("min_by(open, pred_id) AS open"),
            expr("max_by(close, pred_id) AS close"),
            expr("max(high) AS high"),
            expr("min(low) AS low"),
            expr("sum(close) AS closes"),
            expr("count(close) AS n_closes"),
            expr("sum(predicted_price) AS predictions"),
            expr("count(predicted_price) AS n_predictions"),
            expr("sum(volume) AS volume"),
        )
        return bars_df.groupBy("symbol", utc_date("ts").alias("day")).agg(
            expr("sum(n_rows) AS n_rows"),
            expr("count(*) AS n_bars"),
            expr("min_by(open, ts) AS first_open"),
            expr("max_by(close, ts) AS last_close"),
            expr("max(high) AS max_high"),
            expr("min(low) AS min_low"),
            expr("try_divide(sum(closes), sum(n_closes)) AS mean_close"),
            expr("try_divide(sum(predictions), sum(n_predictions)) AS mean_predicted"),
            expr("sum(volume) AS total_volume"),
        )

    return transform_store_by_symbol(nullify_non_finite(store_df), aggregate_daily)


def describe_store(store_df: DataFrame) -> DataFrame:
    """Return one row with the store's counts and exact summary statistics of its finite closes."""
    closes_df = store_df.filter(is_finite("close")).select("close")
    quantile_cols = interpolated_quantiles(
        "close", {"median_close": 0.5, "p95_close": 0.95}
    )
    quantiles_df = value_distribution(closes_df, "close").select(struct(*quantile_cols))
    stats_df = nullify_non_finite(store_df).selectExpr(
        "count(*) AS n_rows",
        "count(DISTINCT symbol) AS n_symbols",
        "count(close) AS n_closes",
        "min(close) AS min_close",
        "max(close) AS max_close",
        "avg(close) AS mean_close",
        "stddev_pop(close) AS sd_population",
        "stddev_samp(close) AS sd_sample",
    )
    return stats_df.withColumn("centre", quantiles_df.scalar()).select(
        *stats_df.columns, "centre.*"
    )


def rank_trading_days(store_df: DataFrame) -> DataFrame:
    """Return exact row, bar and symbol counts per UTC day; `position` 1 has the most rows."""

    def count_bars(df: DataFrame) -> DataFrame:
        by_symbol_day = with_day(df).groupBy("symbol", "day")
        return by_symbol_day.agg(
            expr("count(*) AS n_rows"), expr("count(DISTINCT ts) AS n_bars")
        )

    symbol_day_df = transform_store_by_symbol(store_df, count_bars)
    daily_df = symbol_day_df.groupBy("day").agg(
        expr("sum(n_rows) AS n_rows"),
        expr("sum(n_bars) AS n_bars"),
        expr("count(*) AS n_symbols"),
    )
    return daily_df.withColumn(
        "position", row_number().over(Window.orderBy(desc("n_rows"), "day"))
    )


def histogram(
    store_df: DataFrame, column: str, boundaries: Sequence[float]
) -> DataFrame:
    """Count rows per [low, high) bucket of `boundaries`; all remaining values fall into 'other'."""
    when_clauses = " ".join(
        f"WHEN {column} >= {low} AND {column} < {high} THEN '{low}-{high}'"
        for low, high in pairwise(sorted(boundaries))
    )
    counts_df = store_df.groupBy(
        expr(f"CASE {when_clauses} ELSE 'other' END AS bucket")
    ).agg(expr("count(*) AS n_rows"), expr("count(DISTINCT symbol) AS n_symbols"))
    return counts_df.withColumn("share", expr("n_rows / sum(n_rows) OVER ()"))


def bucket_by_volume(store_df: DataFrame, n_buckets: int = 10) -> DataFrame:
    """Aggregate rows into `n_buckets` volume quantiles, keeping ties in the same bucket."""
    moves_df = nullify_non_finite(store_df).selectExpr(
        "volume", "abs(predicted_price - close) AS move"
    )
    distribution_df = value_distribution(
        moves_df.filter("volume IS NOT NULL"),
        "volume",
        expr("sum(move) AS total_move"),
        expr("count(move) AS n_moves"),
    )
    return distribution_df.groupBy(
        expr(f"int(1 + {n_buckets} * n_smaller DIV n_total) AS tier")
    ).agg(
        expr("sum(n_rows) AS n_rows"),
        expr("min(volume) AS min_volume"),
        expr("max(volume) AS max_volume"),
        expr("try_divide(sum(total_move), sum(n_moves)) AS mean_abs_move"),
    )


def summarize_facets(store_df: DataFrame) -> DataFrame:
    """Compute totals by symbol, by UTC day and overall in a single scan of the store."""
    symbol_day_df = (
        with_day(filter_valid_timestamps(nullify_non_finite(store_df)))
        .groupBy("symbol", "day")
        .agg(
            expr("count(*) AS n_rows"),
            expr("count(predicted_price) AS n_predicted"),
            expr("sum(volume) AS volume"),
            expr("sum(close) AS closes"),
            expr("count(close) AS n_closes"),
        )
    )
    facets_expr = "stack(3, 'symbol', symbol, 'day', string(day), 'all', 'all') AS (facet, member)"
    default_total_df = store_df.sparkSession.sql(
        "SELECT 'all' AS facet, 'all' AS member, 0L AS n_rows, 0L AS n_predicted"
    )
    return (
        symbol_day_df.selectExpr("*", facets_expr)
        .unionByName(default_total_df, allowMissingColumns=True)
        .groupBy("facet", "member")
        .agg(
            expr("sum(n_rows) AS n_rows"),
            expr("sum(n_predicted) AS n_predicted"),
            expr("sum(volume) AS total_volume"),
            expr("try_divide(sum(closes), sum(n_closes)) AS mean_close"),
        )
    )


def summarize_calendar(store_df: DataFrame) -> DataFrame:
    """Aggregate bar counts and volume by month, weekday (1 is Monday) and hour, all in UTC."""
    hourly_df = (
        transform_store_by_symbol(store_df, last_stored)
        .withColumns({"day": utc_date("ts"), "minute": minute_of_day("ts")})
        .groupBy("day", expr("int(minute DIV 60) AS hour"))
        .agg(
            expr("count(*) AS n_bars"),
            expr("sum(volume) AS volume"),
            expr("count(volume) AS n_volumes"),
        )
    )
    return hourly_df.groupBy(
        expr("left(string(day), 7) AS month"),
        expr("weekday(day) + 1 AS weekday"),
        "hour",
    ).agg(
        expr("sum(n_bars) AS n_bars"),
        expr("count(*) AS n_days"),
        expr("sum(volume) AS total_volume"),
        expr("try_divide(sum(volume), sum(n_volumes)) AS mean_volume"),
        expr("datediff(max(max(day)) OVER (), max(day)) AS days_ago"),
    )


def collect_daily_closes(store_df: DataFrame) -> DataFrame:
    """Collect closes into one time-ordered array per symbol and UTC day.

    Bars are deduplicated and timestamps have second precision, so no array exceeds 86,400 elements.
    """

    def collect_points(df: DataFrame) -> DataFrame:
        point = struct("ts", "close", minute_of_day("ts").alias("minute"))
        return (
            with_day(last_stored(df))
            .filter(is_finite("close"))
            .groupBy("symbol", "day")
            .agg(sort_array(collect_list(point)).alias("points"))
        )

    return transform_store_by_symbol(store_df, collect_points).selectExpr(
        "symbol",
        "day",
        "size(points) AS n_bars",
        "points.close AS closes",
        "points.minute AS minutes_of_day",
        "array_distinct(sort_array(points.close)) AS price_levels",
    )


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics per symbol and day."""
    return summarize_days(PREDICTIONS.load(spark, data_dir))


def store_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row of summary statistics for the whole store."""
    return describe_store(PREDICTIONS.load(spark, data_dir))


def bars_per_trading_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the store's trading days by descending row count."""
    return rank_trading_days(PREDICTIONS.load(spark, data_dir))


def close_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of stored closes over fixed price bands."""
    return histogram(PREDICTIONS.load(spark, data_dir), "close", PRICE_BANDS)


def volume_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stored rows into volume deciles, with the mean absolute predicted move for each."""
    return bucket_by_volume(PREDICTIONS.load(spark, data_dir)).withColumnRenamed(
        "tier", "decile"
    )


def facet_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store's totals by symbol, by day and overall."""
    return summarize_facets(PREDICTIONS.load(spark, data_dir))


def volume_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trading volume by month, weekday and hour."""
    return summarize_calendar(PREDICTIONS.load(spark, data_dir))


def collect_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per symbol and day with an array of closes for charting."""
    return collect_daily_closes(PREDICTIONS.load(spark, data_dir))

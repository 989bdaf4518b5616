"""Enrich and reshape rows from the prediction store."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, expr, lag, lit, try_divide

from tickloom.functions.numbers import direction, is_finite
from tickloom.functions.times import utc_date
from tickloom.operators.cleaning import nullify_non_finite, filter_valid_timestamps
from tickloom.operators.skew import lookup_join
from tickloom.operators.symbols import transform_store_by_symbol
from tickloom.operators.temporal import look_back_in_blocks, preceding_minutes
from tickloom.schemas import BAR_KEY, PRICES
from tickloom.sources.tables import PREDICTIONS


def with_derived_fields(store: DataFrame) -> DataFrame:
    """Derive each row's range, turnover, log return and predicted move, or null if undefined."""
    return nullify_non_finite(store).select(
        "pred_id",
        "symbol",
        expr("high - low AS bar_range"),
        expr("close * volume AS turnover"),
        expr("IF(open > 0 AND close > 0, ln(close / open), NULL) AS log_return"),
        expr("predicted_price - close AS predicted_move"),
        expr("try_divide(100 * (predicted_price - close), close) AS predicted_pct"),
        direction("predicted_price", "close", missing="unknown").alias("direction"),
    )


def with_daily_means(store: DataFrame) -> DataFrame:
    """Add the symbol's mean close for each row's UTC day and for its previous trading day."""
    bars = nullify_non_finite(filter_valid_timestamps(store)).select(
        "pred_id", "symbol", "ts", "close", utc_date("ts").alias("day")
    )
    prev_mean = lag("day_mean").over(Window.partitionBy("symbol").orderBy("day"))
    means = bars.groupBy("symbol", "day").agg(avg("close").alias("day_mean"))
    joined = lookup_join(
        bars, means.withColumn("previous_day_mean", prev_mean), ["symbol", "day"]
    )
    return joined.selectExpr(
        "pred_id",
        "symbol",
        "ts",
        "close",
        "day_mean",
        "previous_day_mean",
        "try_divide(close, day_mean) AS close_ratio",
    )


def with_recent_range(store: DataFrame, minutes: int = 15) -> DataFrame:
    """Compare each row with its symbol's rows in the preceding `minutes`, and flag breakouts.

    Non-skewed symbols use a single range window. Hot symbols are pre-aggregated to one row per
    timestamp, windowed in time blocks and joined back.
    """

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "n_recent": coalesce(F.sum("n_rows").over(window), lit(0)),
            "recent_high": F.max("high").over(window),
            "recent_low": F.min("low").over(window),
            "recent_mean_volume": try_divide(
                F.sum("volume").over(window), F.sum("n_volumes").over(window)
            ),
        }

    def apply_range_window(df: DataFrame) -> DataFrame:
        return df.withColumns(
            build_window_columns(preceding_minutes(minutes, "symbol"))
        )

    def apply_block_windows(df: DataFrame) -> DataFrame:
        sum_cols = ("n_rows", "volume", "n_volumes")
        per_ts = df.groupBy(*BAR_KEY).agg(
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            *[F.sum(name).alias(name) for name in sum_cols],
        )
        ranges = look_back_in_blocks(per_ts, minutes, build_window_columns).drop(
            "high", "low", *sum_cols
        )
        return lookup_join(df, ranges, BAR_KEY)

    with_counts = nullify_non_finite(store).selectExpr(
        "*", "1L AS n_rows", "bigint(volume IS NOT NULL) AS n_volumes"
    )
    enriched = transform_store_by_symbol(
        with_counts, apply_range_window, if_hot=apply_block_windows
    )
    return enriched.selectExpr(
        "pred_id",
        *BAR_KEY,
        "n_recent",
        "recent_high",
        "recent_low",
        "recent_mean_volume",
        "coalesce(close > recent_high, false) AS is_breakout",
    )


def to_long_form(store: DataFrame) -> DataFrame:
    """Unpivot the price columns into one row per finite price."""
    stack_args = ", ".join(
        f"'{name}', {index}, {name}" for index, name in enumerate(PRICES)
    )
    stack_sql = f"stack({len(PRICES)}, {stack_args}) AS (field, field_index, price)"
    return (
        filter_valid_timestamps(store)
        .selectExpr("pred_id", "symbol", "ts", stack_sql)
        .filter(is_finite("price"))
        .select("pred_id", "field", "field_index", "symbol", "ts", "price")
    )


def to_documents(store: DataFrame) -> DataFrame:
    """Nest each row's finite prices in an array, with their mean and those below the prediction."""
    price_structs = ", ".join(
        f"struct('{name}' AS name, {name} AS price)" for name in PRICES
    )
    non_null_prices = expr(f"filter(array({price_structs}), p -> p.price IS NOT NULL)")
    below_prediction_sql = (
        "transform(filter(prices, p -> p.price < predicted_price), p -> p.name)"
    )
    return (
        nullify_non_finite(store)
        .withColumn("prices", non_null_prices)
        .selectExpr(
            "pred_id",
            "symbol",
            "prices",
            "try_divide(aggregate(prices, 0D, (s, p) -> s + p.price), size(prices)) AS mean_price",
            f"IF(predicted_price IS NULL, NULL, {below_prediction_sql}) AS below_prediction",
        )
    )


def derive_bar_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the range, returns, turnover and predicted move for every stored row."""
    return with_derived_fields(PREDICTIONS.load(spark, data_dir))


def bars_beside_daily_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich stored rows with their symbol's mean close for the same and previous trading day."""
    return with_daily_means(PREDICTIONS.load(spark, data_dir))


def recent_bars_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich stored rows with their symbol's range and volume over the preceding 15 minutes."""
    return with_recent_range(PREDICTIONS.load(spark, data_dir))


def unwind_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prediction store in long format, with one row per price."""
    return to_long_form(PREDICTIONS.load(spark, data_dir))


def nested_bar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prediction store as nested documents."""
    return to_documents(PREDICTIONS.load(spark, data_dir))

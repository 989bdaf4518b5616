"""Batch scoring and forecasting with saved models."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.models.scoring import get_latest_models, predicted_price, score_by_symbol
from tickloom.operators.cleaning import (
    drop_incomplete,
    nullify_non_finite,
    with_parsed_time,
)
from tickloom.operators.symbols import get_latest_final_bars
from tickloom.operators.temporal import as_of_join
from tickloom.sources.outputs import save_by_day
from tickloom.sources.tables import BAR_HISTORY, PREDICTIONS, SAVED_MODELS, read_store
from tickloom.storage import scratch_folder


def rescore_store(
    spark: SparkSession, store_path: str, models_path: str, target_path: str
) -> DataFrame:
    """Rescore each row with its symbol's latest model and write a new store partitioned by UTC day.

    The previous prediction is kept as `old_price` and is never a fallback for a missing new one.
    """
    store = nullify_non_finite(with_parsed_time(read_store(spark, store_path)))
    models = get_latest_models(SAVED_MODELS.read(spark, models_path))
    rescored = score_by_symbol(
        store.withColumnRenamed("predicted_price", "old_price"), models
    )
    return save_by_day(rescored, target_path)


def score_point_in_time(history: DataFrame, models: DataFrame) -> DataFrame:
    """Score each complete bar with the latest model saved as of the bar's timestamp."""
    bars = drop_incomplete(history)
    joined = as_of_join(
        bars, models, "symbol", ("ts", "bar_id"), ("saved_at", "model_id")
    )
    return joined.select(
        "bar_id",
        "symbol",
        "ts",
        "model_id",
        "saved_at",
        predicted_price().alias("predicted_price"),
    )


def forecast(history: DataFrame, models: DataFrame, steps: int) -> DataFrame:
    """Recursively forecast `steps` bars ahead of each symbol's latest bar.

    Each synthetic input bar opens at the previous close, closes at the last prediction, has no
    wicks and carries forward the latest observed volume.
    """
    if steps < 1:
        raise ValueError(f"a forecast needs at least one step: {steps}")
    open_sql = "element_at(closes, -2)"
    close_sql = "element_at(closes, -1)"
    path_sql = f"""aggregate(
        array_repeat(0, {steps - 1}),
        array(close, first_prediction),
        (closes, _) -> array_append(
            closes,
            intercept + w_open * {open_sql} + w_high * greatest({open_sql}, {close_sql})
            + w_low * least({open_sql}, {close_sql}) + w_close * {close_sql} + w_volume * volume
        )
    )"""
    return (
        get_latest_final_bars(history)
        .join(get_latest_models(models), "symbol")
        .withColumn("first_prediction", predicted_price())
        .selectExpr(
            "symbol",
            "ts",
            "model_id",
            f"posexplode({path_sql}) AS (step, predicted_price)",
        )
        .filter("step > 0")
        .selectExpr("symbol", "step", "ts AS from_ts", "model_id", "predicted_price")
    )


def rescore_prediction_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the store with each symbol's latest model and return the old and new predictions."""
    rescored = rescore_store(
        spark,
        PREDICTIONS.path(data_dir),
        SAVED_MODELS.path(data_dir),
        scratch_folder(spark, "store"),
    )
    return rescored.select(
        "pred_id", "symbol", "ts_text", "model_id", "old_price", "predicted_price"
    )


def score_with_model_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each complete historical bar with the model that was active at its timestamp."""
    history = BAR_HISTORY.load(spark, data_dir)
    models = SAVED_MODELS.load(spark, data_dir)
    return score_point_in_time(history, models)


def forecast_five_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next five closes for every symbol that has a bar and a model."""
    return forecast(
        BAR_HISTORY.load(spark, data_dir), SAVED_MODELS.load(spark, data_dir), steps=5
    )

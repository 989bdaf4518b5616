"""Prediction accuracy metrics and trading signal backtests."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, lead, log

from tickloom.functions.numbers import direction, finite_or_null, is_finite, is_positive
from tickloom.functions.times import utc_date
from tickloom.models import moments
from tickloom.models.dataset import label
from tickloom.operators.series import RunningAggregate
from tickloom.operators.symbols import store_series
from tickloom.plans.training import MIN_TRAIN_ROWS
from tickloom.sources.tables import BAR_HISTORY, PREDICTIONS


def with_outcomes(store: DataFrame) -> DataFrame:
    """Add the next bar's close as `actual`, ignoring time gaps, and drop bars with no next bar."""
    bars = store_series(store, keep=is_finite("close")).with_next(actual="close").rows()
    labeled_bars = bars.filter("actual IS NOT NULL")
    return labeled_bars.withColumn("predicted_price", finite_or_null("predicted_price"))


def compute_daily_accuracy(store: DataFrame) -> DataFrame:
    """Compute prediction errors and a naive no-change baseline per symbol and UTC day."""
    return (
        with_outcomes(store)
        .filter("predicted_price IS NOT NULL")
        .selectExpr(
            "symbol",
            "ts",
            "predicted_price - actual AS error",
            "close - actual AS naive",
        )
        .groupBy("symbol", utc_date("ts").alias("day"))
        .agg(
            expr("count(*) AS n_judged"),
            expr("avg(error) AS bias"),
            expr("avg(abs(error)) AS mae"),
            expr("sqrt(avg(error * error)) AS rmse"),
            expr("avg(abs(naive)) AS naive_mae"),
            expr("count_if(abs(error) < abs(naive)) AS n_better"),
        )
    )


def compute_confusion_by_symbol(store: DataFrame) -> DataFrame:
    """Compute the confusion matrix of predicted versus actual direction for each symbol."""
    confusion_counts = (
        with_outcomes(store)
        .groupBy(
            "symbol",
            direction("predicted_price", "close", missing="none").alias("predicted"),
            direction("actual", "close", missing="none").alias("actual"),
        )
        .agg(count("*").alias("n_bars"))
    )
    symbol_total = F.sum("n_bars").over(Window.partitionBy("symbol"))
    return confusion_counts.withColumn("share", col("n_bars") / symbol_total)


def backtest_signal(store: DataFrame) -> DataFrame:
    """Backtest holding a long position until the next bar whenever a rise is predicted.

    Transaction costs are ignored. Equity is tracked in log space, which turns its cumulative
    product into a cumulative sum.
    """
    periods = (
        store_series(store, keep=is_positive("close"))
        .with_columns(
            held=is_finite("predicted_price") & expr("predicted_price > close")
        )
        .sliding(
            lambda window: {
                "gain": log(lead("close").over(window) / col("close")),
                "was_held": lag("held", default=False).over(window),
            },
            before=1,
            after=1,
        )
        .running(equity=RunningAggregate("sum", "IF(held, gain, 0)"))
        .running(peak=RunningAggregate("max", "greatest(equity, 0)"))
        .rows()
        .filter("gain IS NOT NULL")
    )
    return periods.groupBy("symbol").agg(
        expr("count(*) AS n_periods"),
        expr("count_if(held) AS n_held"),
        expr("count_if(held AND NOT was_held) AS n_entries"),
        expr("exp(sum(IF(held, gain, 0))) AS final_equity"),
        expr("exp(sum(gain)) AS hold_equity"),
        expr("exp(min(equity - peak)) AS worst_ratio"),
    )


def run_walk_forward(history: DataFrame, min_rows: int = MIN_TRAIN_ROWS) -> DataFrame:
    """Run daily walk-forward validation per symbol, training on targets known before each test day.

    The history is scanned once. Each day is aggregated into moments, and a fold's training moments
    are pooled from the preceding days.
    """
    daily_moments = moments.compute_moments(
        label(history),
        "symbol",
        utc_date("ts").alias("bar_day"),
        utc_date("target_ts").alias("target_day"),
    )
    split_moments = daily_moments.selectExpr(
        "symbol",
        "stack(2, bar_day, moments, NULL, date_add(target_day, 1), NULL, moments)"
        " AS (day, test, train)",
    )
    folds = moments.accumulate_moments(split_moments, "train", ["symbol"], "day")
    fitted_folds = moments.fit(
        folds.filter(f"test IS NOT NULL AND train.n >= {min_rows}"), "train"
    )
    return (
        fitted_folds.withColumn("mse", moments.mean_squared_error("test"))
        .withColumn("naive_mse", moments.naive_squared_error("test"))
        .groupBy("symbol", "day")
        .agg(
            expr("max(train.n) AS n_train"),
            expr("sum(test.n) AS n_test"),
            expr("sqrt(sum(test.n * mse) / sum(test.n)) AS rmse"),
            expr("sqrt(sum(test.n * naive_mse) / sum(test.n)) AS naive_rmse"),
        )
    )


def prediction_accuracy_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored prediction errors per symbol and day against a no-change baseline."""
    return compute_daily_accuracy(PREDICTIONS.load(spark, data_dir))


def direction_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each symbol's confusion matrix of predicted versus actual direction."""
    return compute_confusion_by_symbol(PREDICTIONS.load(spark, data_dir))


def signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each symbol's equity from trading on the predictions with buy-and-hold."""
    return backtest_signal(PREDICTIONS.load(spark, data_dir))


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report out-of-sample errors from simulated nightly retraining of each symbol's model."""
    return run_walk_forward(BAR_HISTORY.load(spark, data_dir))

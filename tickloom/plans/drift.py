"""Feature drift between training history and live bars, to find symbols that need retraining."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tickloom.functions.numbers import round_to_float32
from tickloom.operators.cleaning import final_bars, get_latest_versions
from tickloom.operators.messages import extract_valid_bars
from tickloom.operators.series import RunningAggregate, Series
from tickloom.operators.skew import materialize_if_large, estimate_task_count
from tickloom.schemas import BAR_KEY_BY_TIME, BAR_VALUES, PRICES
from tickloom.sources.tables import BAR_HISTORY, BAR_MESSAGES

_GROUP_KEYS = ("symbol", "feature")


def measure_drift(history: DataFrame, messages: DataFrame) -> DataFrame:
    """Compare historical and live feature distributions for each symbol with bars in both sources.

    `distance` is the exact Kolmogorov-Smirnov statistic, and `n_outside` counts the live values
    outside the historical range. Bars are deduplicated to their latest version. Historical prices
    are rounded to float32 to match live prices, so that rounding is not mistaken for drift.
    """
    history_bars = final_bars(
        history.withColumns({name: round_to_float32(name) for name in PRICES})
    )
    live_bars = get_latest_versions(
        extract_valid_bars(messages), BAR_KEY_BY_TIME, "msg_id"
    )
    feature_exprs = [f"double({name}) AS {name}" for name in BAR_VALUES]
    bars = history_bars.selectExpr("symbol", "false AS is_live", *feature_exprs).union(
        live_bars.selectExpr("symbol", "true AS is_live", *feature_exprs)
    )
    values = materialize_if_large(bars).unpivot(
        ["symbol", "is_live"], BAR_VALUES, "feature", "value"
    )

    def count_values(df: DataFrame) -> DataFrame:
        counts = expr("count_if(NOT is_live) AS history"), expr(
            "count_if(is_live) AS live"
        )
        return df.groupBy(*_GROUP_KEYS, "value").agg(*counts)

    out_of_range_sql = "history_so_far = 0 OR history_so_far - history = n_history"
    # Counting and sorting expands the values to many times their shuffle size.
    n_tasks = estimate_task_count(values)
    return (
        Series.of(values, _GROUP_KEYS, ["value"], reduce=count_values, tasks=n_tasks)
        .running(
            history_so_far=RunningAggregate("sum", "history"),
            live_so_far=RunningAggregate("sum", "live"),
            n_history=RunningAggregate("sum", "history", "all"),
            n_live=RunningAggregate("sum", "live", "all"),
        )
        .rows()
        .filter("n_history > 0 AND n_live > 0")
        .groupBy(*_GROUP_KEYS, "n_history", "n_live")
        .agg(
            expr(
                "max(abs(history_so_far / n_history - live_so_far / n_live)) AS distance"
            ),
            expr(f"sum(IF({out_of_range_sql}, live, 0)) AS n_outside"),
        )
    )


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drift in each symbol's five features between the history and the live topic."""
    return measure_drift(
        BAR_HISTORY.load(spark, data_dir), BAR_MESSAGES.load(spark, data_dir)
    )

"""Schedulable retraining pipeline: merge, train, then deploy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, sqrt

from tickloom.models import moments
from tickloom.models.dataset import label_and_split
from tickloom.models.scoring import get_latest_models
from tickloom.operators.cleaning import drop_incomplete
from tickloom.operators.skew import materialize_if_large
from tickloom.plans.bars import TRAINING_PERIOD_DAYS, select_period
from tickloom.plans.training import MIN_TRAIN_ROWS, fit_and_evaluate
from tickloom.session import partition_per_core
from tickloom.sources.feeds import Feed, Folder
from tickloom.sources.outputs import save_table
from tickloom.sources.tables import BAR_HISTORY, BAR_MESSAGES, SAVED_MODELS
from tickloom.storage import scratch_folder
from tickloom.streaming.model_updates import serving_table
from tickloom.streaming.revisions import start_history_merge
from tickloom.streaming.runner import await_termination


def retrain(
    spark: SparkSession,
    source: Feed,
    history_path: str,
    models_path: str,
    work_dir: str,
    trading_days: int = TRAINING_PERIOD_DAYS,
    min_rows: int = MIN_TRAIN_ROWS,
) -> DataFrame:
    """Merge live bars into the history, retrain each symbol on recent days, and deploy the models.

    Returns each new model with its errors and test R-squared, plus the test error of the model it
    replaces at `models_path`. Symbols with fewer than `min_rows` training rows keep their current
    model, and no models change if a stage fails. `work_dir` contains the merged `history`, its
    `checkpoint` and the `report`.
    """
    history = BAR_HISTORY.read(spark, history_path)
    merged_path = f"{work_dir}/history"
    current_models = get_latest_models(SAVED_MODELS.read(spark, models_path))
    checkpoint = f"{work_dir}/checkpoint"
    with partition_per_core(spark):
        await_termination(
            start_history_merge(
                spark, source, merged_path, checkpoint, None, history=history
            )
        )

    bars = materialize_if_large(drop_incomplete(BAR_HISTORY.read(spark, merged_path)))
    labeled_bars = label_and_split(select_period(bars, trading_days))
    subset_moments = moments.compute_subset_moments(labeled_bars, "symbol").filter(
        f"train.n >= {min_rows}"
    )
    with_baseline = subset_moments.join(current_models, "symbol", "left").select(
        *subset_moments.columns,
        col("model_id").alias("old_model_id"),
        sqrt(moments.mean_squared_error("test")).alias("old_rmse"),
    )
    fitted_models = fit_and_evaluate(
        with_baseline, "symbol", "old_model_id", "old_rmse"
    )
    report = save_table(fitted_models, f"{work_dir}/report")
    _deploy_models(report, current_models, models_path)
    return report


def _deploy_models(
    fitted_models: DataFrame, current_models: DataFrame, models_path: str
) -> None:
    """Replace the models of the retrained symbols in a single write."""
    model_id = (current_models.agg(F.max("model_id")).first()[0] or 0) + 1
    metadata_columns = {
        "model_id": lit(model_id).cast("long"),
        "saved_at": current_timestamp(),
    }
    new_models = fitted_models.withColumns(metadata_columns).select(
        current_models.columns
    )
    serving = serving_table(fitted_models.sparkSession, models_path)
    if serving.exists():
        serving.upsert(new_models, f"retrained-{model_id}")
    else:
        save_table(get_latest_models(current_models.union(new_models)), models_path)


def retrain_on_merged_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each retrained symbol's errors and its previous model's error on the same test set."""
    work_dir = scratch_folder(spark, "retraining")
    source = Folder.recorded(BAR_MESSAGES, data_dir)
    save_table(SAVED_MODELS.load(spark, data_dir), f"{work_dir}/models")
    return retrain(
        spark, source, BAR_HISTORY.path(data_dir), f"{work_dir}/models", work_dir
    ).select(
        "symbol",
        "n_train",
        "n_test",
        "train_rmse",
        "test_rmse",
        "old_model_id",
        "old_rmse",
    )

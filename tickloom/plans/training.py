"""Training, tuning and evaluating the linear next-close model."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, sqrt

from tickloom.models import moments
from tickloom.models.dataset import label, label_and_split
from tickloom.models.scoring import predicted_price, save_models
from tickloom.operators.skew import materialize_if_large, lookup_join
from tickloom.schemas import BAR_VALUES, COEFFICIENTS
from tickloom.sources.outputs import save_table
from tickloom.sources.tables import BAR_HISTORY, SAVED_MODELS
from tickloom.storage import materialize, scratch_folder

log = logging.getLogger(__name__)

MIN_TRAIN_ROWS = 30
PENALTY_EXPONENTS = (-5, -4, -3, -2, -1)
_RMSE_TIE_TOLERANCE = 1e-9


def fit_and_evaluate(moments_df: DataFrame, *keys: str) -> DataFrame:
    """Fit a model to each row's `train` moments and compute its training and test metrics."""
    return moments.fit(moments_df, "train").select(
        *keys,
        *COEFFICIENTS,
        expr("train.n AS n_train"),
        expr("test.n AS n_test"),
        sqrt(moments.mean_squared_error("train")).alias("train_rmse"),
        sqrt(moments.mean_squared_error("test")).alias("test_rmse"),
        moments.r_squared("test").alias("test_r2"),
    )


def train_pooled_model(
    spark: SparkSession, history_path: str, model_path: str
) -> DataFrame:
    """Fit one model on the training rows of all symbols and save it regardless of its test score.

    Returns the reloaded model with its error metrics. If the training set is empty, the result is
    empty and the previous model is not overwritten.
    """
    split_df = label_and_split(BAR_HISTORY.read(spark, history_path))
    moments_df = moments.compute_subset_moments(split_df).filter("train IS NOT NULL")
    model_df = materialize(fit_and_evaluate(moments_df))
    summary = model_df.first()
    if summary is None:
        log.warning("No training rows in %s; no model was saved", history_path)
        return model_df
    log.info(
        "Test R²: %s",
        "undefined" if summary.test_r2 is None else f"{summary.test_r2:.4f}",
    )
    return save_models(model_df, model_path)


def train_symbol_models(
    spark: SparkSession,
    history_path: str,
    models_path: str,
    min_rows: int = MIN_TRAIN_ROWS,
) -> DataFrame:
    """Fit, evaluate and save one model for each symbol with at least `min_rows` training rows.

    The remaining symbols are written to the table `<models_path>/skipped`.
    """
    history = BAR_HISTORY.read(spark, history_path)
    moments_df = moments.compute_subset_moments(label_and_split(history), "symbol")
    fitted_df = fit_and_evaluate(moments_df.filter(f"train.n >= {min_rows}"), "symbol")
    models_df = save_models(fitted_df, models_path)
    skipped_df = (
        history.select("symbol").distinct().join(models_df, "symbol", "left_anti")
    )
    save_table(skipped_df, f"{models_path}/skipped")
    return models_df


def tune_symbol_models(
    spark: SparkSession,
    history_path: str,
    models_path: str,
    exponents: Sequence[int] = PENALTY_EXPONENTS,
    min_rows: int = MIN_TRAIN_ROWS,
) -> DataFrame:
    """Grid search ridge penalties of `10 ** exponent` and save the best model for each symbol.

    The best model has the lowest test RMSE; ties within tolerance go to the smallest penalty. All
    penalties are fitted and evaluated in a single pass over the history.
    """
    grid_df = (
        moments.compute_subset_moments(
            label_and_split(BAR_HISTORY.read(spark, history_path)), "symbol"
        )
        .filter(f"train.n >= {min_rows}")
        .withColumn("penalty_exponent", explode(lit(sorted(set(exponents)))))
    )
    trials_df = moments.fit(
        grid_df, "train", penalty="pow(10, penalty_exponent)"
    ).select(
        "symbol",
        "penalty_exponent",
        *COEFFICIENTS,
        expr("train.n AS n_train"),
        sqrt(moments.mean_squared_error("train")).alias("train_rmse"),
        sqrt(moments.mean_squared_error("test")).alias("test_rmse"),
    )
    symbol_window = Window.partitionBy("symbol")
    is_tied_for_best = (
        col("test_rmse") <= F.min("test_rmse").over(symbol_window) + _RMSE_TIE_TOLERANCE
    )
    best_exponent = expr("min(IF(ties_best, penalty_exponent, NULL))").over(
        symbol_window
    )
    ranked_df = materialize(
        trials_df.withColumn("ties_best", is_tied_for_best)
        .withColumn("is_best", col("penalty_exponent") == best_exponent)
        .drop("ties_best")
    )
    save_models(ranked_df.filter("is_best").drop("is_best"), models_path)
    return ranked_df.select(
        "symbol", "penalty_exponent", "train_rmse", "test_rmse", "is_best"
    )


def predict_holdout(history: DataFrame, min_rows: int = MIN_TRAIN_ROWS) -> DataFrame:
    """Fit per-symbol models and score the test set, predicting null below `min_rows` training rows."""
    split_df = materialize_if_large(label_and_split(history))
    train_moments_df = moments.compute_moments(
        split_df.filter("subset = 'train'"), "symbol"
    )
    models_df = moments.fit(
        train_moments_df.filter(f"moments.n >= {min_rows}"), "moments"
    ).drop("moments")
    return lookup_join(
        split_df.filter("subset = 'test'"), models_df, ["symbol"]
    ).select(
        "bar_id",
        "symbol",
        "ts",
        "close",
        "target",
        predicted_price().alias("predicted_price"),
    )


def evaluate_models(history: DataFrame, models_df: DataFrame) -> DataFrame:
    """Evaluate each model on its symbol's test set against a naive no-change baseline.

    Each model joins to one pre-aggregated row of moments, so extra versions add no scans of the bars.
    """
    test_moments_df = moments.compute_moments(
        label_and_split(history).filter("subset = 'test'"), "symbol"
    )
    return lookup_join(models_df, test_moments_df, ["symbol"], "inner").select(
        "model_id",
        "symbol",
        expr("moments.n AS n_test"),
        sqrt(moments.mean_squared_error("moments")).alias("rmse"),
        sqrt(moments.naive_squared_error("moments")).alias("naive_rmse"),
        moments.r_squared("moments").alias("r2"),
    )


def label_next_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training set: five features per complete bar, with the next close as the target."""
    features_expr = f"CAST(array({', '.join(BAR_VALUES)}) AS ARRAY<DOUBLE>) AS features"
    labelled_df = label(BAR_HISTORY.load(spark, data_dir))
    return labelled_df.selectExpr(
        "bar_id", "symbol", "ts", features_expr, "target", "target_ts"
    )


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the first 80% of each symbol's labelled bars to 'train' and the rest to 'test'."""
    split_df = label_and_split(BAR_HISTORY.load(spark, data_dir))
    return split_df.select("bar_id", "symbol", "ts", "target", "position", "subset")


def train_next_close_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one next-close model on all symbols and return it with its training and test metrics."""
    return train_pooled_model(
        spark, BAR_HISTORY.path(data_dir), scratch_folder(spark, "model")
    )


def train_models_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one next-close model per symbol and return it with training RMSE and test R-squared."""
    models_path = scratch_folder(spark, "models")
    return train_symbol_models(spark, BAR_HISTORY.path(data_dir), models_path).drop(
        "test_rmse"
    )


def tune_ridge_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's error metrics for five ridge penalties, flagging the best one."""
    return tune_symbol_models(
        spark, BAR_HISTORY.path(data_dir), scratch_folder(spark, "models")
    )


def predict_holdout_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holdout bar with its target and a newly trained per-symbol model's prediction."""
    return predict_holdout(BAR_HISTORY.load(spark, data_dir))


def evaluate_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout metrics for every saved model version."""
    return evaluate_models(
        BAR_HISTORY.load(spark, data_dir), SAVED_MODELS.load(spark, data_dir)
    )

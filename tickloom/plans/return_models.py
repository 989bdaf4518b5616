"""Pooled alternatives to the next-close model: logistic, Huber and random forest regression."""

import logging

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, expr, greatest, least, lit

from tickloom.functions.numbers import basis_points
from tickloom.models.convex import LOGISTIC_LOSS, FitResult, Loss, huber_loss, minimise
from tickloom.models.dataset import (
    SHAPE_FEATURES,
    to_load_ordered_series,
    shape_features,
    split_series,
    filter_tradable_bars,
)
from tickloom.sources.outputs import save_table, save_version
from tickloom.sources.tables import BAR_HISTORY
from tickloom.storage import materialize, scratch_folder

log = logging.getLogger(__name__)

HUBER_THRESHOLD_BP = 20.0


def train_direction_model(
    spark: SparkSession, history_path: str, model_path: str
) -> DataFrame:
    """Fit and save a logistic regression for the probability that the next close is higher."""
    return _train_linear(
        BAR_HISTORY.read(spark, history_path),
        model_path,
        expr("double(target > close)"),
        LOGISTIC_LOSS,
        train_log_loss=("train", LOGISTIC_LOSS.value),
        test_log_loss=("test", LOGISTIC_LOSS.value),
    )


def train_robust_model(
    spark: SparkSession,
    history_path: str,
    model_path: str,
    threshold_bp: float = HUBER_THRESHOLD_BP,
) -> DataFrame:
    """Fit and save a Huber regression of the next return, which penalises large errors linearly."""
    loss = huber_loss(threshold_bp)
    return _train_linear(
        BAR_HISTORY.read(spark, history_path),
        model_path,
        basis_points("target", "close"),
        loss,
        train_loss=("train", loss.value),
        test_mae=("test", "abs(score - label)"),
    )


def train_forest(
    spark: SparkSession,
    history_path: str,
    model_path: str,
    n_trees: int = 8,
    max_depth: int = 5,
    seed: int = 7,
    label_quantiles: tuple[float, float] = (0.001, 0.999),
) -> DataFrame:
    """Fit and save a random forest for the next return, then reload it to score the test set.

    Features are the bar's shape and its return since the previous bar. A random forest trains all
    trees in the same few passes, whereas boosting would repeat those passes for each tree. If the
    training set is empty, no model is saved and the predicted return is zero.

    Leaves predict their mean label, so training labels are clipped to `label_quantiles` to keep a
    single bad tick from skewing a leaf. Pass (0, 1) to disable clipping.
    """
    history = BAR_HISTORY.read(spark, history_path)
    series = to_load_ordered_series(filter_tradable_bars(history)).with_previous(
        previous_close="close"
    )
    last_return = basis_points("close", "coalesce(previous_close, close)")
    examples_df = materialize(
        split_series(series).select(
            "bar_id",
            "symbol",
            "ts",
            "subset",
            array(*shape_features().values(), last_return).alias("features"),
            basis_points("target", "close").alias("actual_bp"),
        )
    ).withColumn("features", array_to_vector("features"))
    train_df = examples_df.filter("subset = 'train'")
    test_df = examples_df.filter("subset = 'test'")

    label_bounds = train_df.approxQuantile(
        "actual_bp", list(label_quantiles), relativeError=2e-4
    )
    if not label_bounds:
        predictions_df = test_df.withColumn("predicted_bp", lit(0.0))
    else:
        clipped_label = greatest(
            lit(label_bounds[0]), least("actual_bp", lit(label_bounds[1]))
        )
        model = RandomForestRegressor(
            predictionCol="predicted_bp",
            numTrees=n_trees,
            maxDepth=max_depth,
            minInstancesPerNode=200,
            featureSubsetStrategy="all",
            seed=seed,
        ).fit(train_df.withColumn("label", clipped_label))
        version_path = save_version(spark, model_path, model.save)
        predictions_df = RandomForestRegressionModel.load(version_path).transform(
            test_df
        )
    return predictions_df.select("bar_id", "symbol", "ts", "actual_bp", "predicted_bp")


def _train_linear(
    history: DataFrame,
    model_path: str,
    label: Column,
    loss: Loss,
    **metrics: tuple[str, str],
) -> DataFrame:
    """Fit a linear model on the shape features. Each metric averages an expression over a subset."""
    split_df = split_series(to_load_ordered_series(filter_tradable_bars(history)))
    labelled_df = split_df.withColumns({**shape_features(), "label": label})
    examples_df = materialize(labelled_df.select("subset", "label", *SHAPE_FEATURES))

    def summarize_fit(fit: FitResult) -> DataFrame:
        return examples_df.withColumn("score", fit.score()).select(
            *fit.columns(),
            *[
                expr(f"count_if(subset = '{name}') AS n_{name}")
                for name in ("train", "test")
            ],
            *[
                expr(f"avg({metric_expr}) FILTER (WHERE subset = '{subset}') AS {name}")
                for name, (subset, metric_expr) in metrics.items()
            ],
            lit(fit.converged).alias("converged"),
        )

    fit = minimise(examples_df.filter("subset = 'train'"), SHAPE_FEATURES, loss)
    if fit is None:
        log.warning("No training rows; no model was saved to %s", model_path)
        return summarize_fit(
            FitResult(SHAPE_FEATURES, (0.0,) * 4, converged=False, n_passes=0)
        ).limit(0)
    if fit.converged:
        log.info("The fit converged after %d passes", fit.n_passes)
    else:
        log.warning("The fit did not converge within %d passes", fit.n_passes)
    return save_table(summarize_fit(fit), model_path)


def train_direction_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one binary direction classifier on all symbols and return its weights and log losses."""
    model_path = scratch_folder(spark, "model")
    return train_direction_model(spark, BAR_HISTORY.path(data_dir), model_path).drop(
        "converged"
    )


def train_robust_return_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one robust next-return model on all symbols and return its weights and error metrics."""
    model_path = scratch_folder(spark, "model")
    return train_robust_model(spark, BAR_HISTORY.path(data_dir), model_path).drop(
        "converged"
    )


def train_tree_return_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest and report actual and predicted holdout returns in basis points."""
    return train_forest(
        spark, BAR_HISTORY.path(data_dir), scratch_folder(spark, "model")
    )

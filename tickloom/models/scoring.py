"""Save, load and apply linear next-close models.

A model is a row with an intercept and five weights, so scoring is a join and a weighted sum.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tickloom.operators.cleaning import get_latest_versions
from tickloom.operators.skew import Transform, lookup_join
from tickloom.schemas import BAR_VALUES, COEFFICIENTS
from tickloom.sources.outputs import next_version, save_table
from tickloom.sources.tables import SAVED_MODELS, require_columns
from tickloom.storage import materialize


def predicted_price() -> Column:
    """Predict the price from a row's coefficients and bar values; null if any input is null."""
    return expr(
        " + ".join(["intercept", *[f"w_{name} * {name}" for name in BAR_VALUES]])
    )


def get_latest_models(saved_models: DataFrame) -> DataFrame:
    """Return the model with the highest `model_id` for each symbol."""
    return get_latest_versions(saved_models, ["symbol"], "model_id")


def score_by_symbol(bars: DataFrame, models: DataFrame) -> DataFrame:
    """Add `model_id` and `predicted_price` from one model per symbol; null if there is no model."""
    joined = lookup_join(
        bars, models.select("symbol", "model_id", *COEFFICIENTS), ["symbol"]
    )
    return joined.select(
        *bars.columns, "model_id", predicted_price().alias("predicted_price")
    )


def save_models(models: DataFrame, path: str) -> DataFrame:
    """Overwrite the models at `path`, adding an id and timestamp, and return them as reloaded."""
    model_id = next_version(models.sparkSession, path)
    versioned = models.selectExpr(
        "*", f"{model_id}L AS model_id", "current_timestamp() AS saved_at"
    )
    return save_table(versioned, path).select(models.columns)


def load_scorer(spark: SparkSession, path: str) -> Transform:
    """Load the models at `path` once and return a transform that adds `predicted_price` to bars.

    The table holds per-symbol models, or a pooled model with a null symbol that scores every bar.
    Models saved later do not affect the transform.
    """
    models = materialize(get_latest_models(SAVED_MODELS.read(spark, path)))
    pooled_model = models.filter("symbol IS NULL").first()
    if pooled_model is None:
        return lambda bars: score_by_symbol(bars, models).drop("model_id")

    non_null_cols = [name for name in COEFFICIENTS if pooled_model[name] is not None]
    require_columns(non_null_cols, COEFFICIENTS, f"the model at {path}")
    coefficients = {name: lit(pooled_model[name]) for name in COEFFICIENTS}
    return lambda bars: bars.withColumns(coefficients).select(
        *bars.columns, predicted_price().alias("predicted_price")
    )

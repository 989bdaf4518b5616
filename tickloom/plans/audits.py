"""Data-quality reports on the history, the prediction store and the feed between them."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    lag,
    lit,
    struct,
    unix_micros,
    when,
)

from tickloom.functions.numbers import is_finite, round_to_float32, int32_or_null
from tickloom.functions.times import MICROS_PER_MINUTE, elapsed, utc_date
from tickloom.models.scoring import get_latest_models
from tickloom.operators.cleaning import (
    drop_incomplete,
    get_latest_versions,
    nullify_non_finite,
    filter_valid_timestamps,
    with_day,
    with_parsed_time,
)
from tickloom.operators.messages import with_default_symbol
from tickloom.operators.series import RunningAggregate, Series
from tickloom.operators.skew import lookup_join, apply_with_shared_shuffle
from tickloom.schemas import BAR_KEY, BAR_VALUES, PRICES
from tickloom.sources.tables import BAR_HISTORY, BAR_MESSAGES, PREDICTIONS, SAVED_MODELS
from tickloom.storage import materialize


def check_history_quality(history: DataFrame) -> DataFrame:
    """Count duplicate, incomplete and inconsistent bars per symbol and UTC day."""
    out_of_range = "least(open, close) < low OR greatest(open, close) > high"

    def count_violations(bars: DataFrame) -> DataFrame:
        flagged = with_day(bars).withColumn("complete", is_finite(*BAR_VALUES))
        return flagged.groupBy("symbol", "day").agg(
            expr("count(*) AS n_rows"),
            expr("count(*) - count(DISTINCT ts) AS n_repeats"),
            expr(
                f"count_if(unix_micros(ts) % {MICROS_PER_MINUTE} != 0) AS n_off_minute"
            ),
            expr("count_if(NOT complete) AS n_incomplete"),
            expr(f"count_if(complete AND ({out_of_range})) AS n_bad_range"),
            expr(
                "count_if(complete AND least(open, high, low, close) <= 0) AS n_bad_price"
            ),
            expr("count_if(complete AND volume < 0) AS n_bad_volume"),
        )

    return apply_with_shared_shuffle(history, ["symbol"], count_violations)


def measure_freshness(store: DataFrame) -> DataFrame:
    """Measure each symbol's lag behind the store's latest timestamp and count out-of-order rows."""
    predictions = filter_valid_timestamps(store).select("symbol", "pred_id", "ts")
    symbol_stats = materialize(
        Series.of(predictions, ["symbol"], ["pred_id"], sized_by=store)
        .running(newest_so_far=RunningAggregate("max", "ts"))
        .rows()
        .groupBy("symbol")
        .agg(
            expr("max(ts) AS newest_ts"),
            expr("count(*) AS n_rows"),
            expr("count_if(ts < newest_so_far) AS n_out_of_order"),
        )
    )
    return (
        symbol_stats.withColumn(
            "store_ts", symbol_stats.select(F.max("newest_ts")).scalar()
        )
        .withColumn(
            "behind_seconds", elapsed("newest_ts", "store_ts", unit_micros=1_000_000)
        )
        .select("symbol", "newest_ts", "behind_seconds", "n_rows", "n_out_of_order")
    )


def find_outages(history: DataFrame, store: DataFrame) -> DataFrame:
    """Find runs of consecutive history bars missing from the store, up to its latest timestamp.

    Uses the gaps-and-islands pattern: the running count of stored bars is constant within a run
    of missing bars, so it serves as the run ID.
    """
    stored = filter_valid_timestamps(store).select(*BAR_KEY)
    latest_micros = stored.select(F.max(unix_micros("ts"))).first()[0]
    expected = history.select(*BAR_KEY).filter(unix_micros("ts") <= lit(latest_micros))

    def flag_expected_bars(bars: DataFrame) -> DataFrame:
        flagged = bars.groupBy(*BAR_KEY).agg(
            expr("bool_or(in_store) AS was_stored"),
            expr("bool_or(NOT in_store) AS expected"),
        )
        return flagged.filter("expected")

    combined = stored.selectExpr("*", "true AS in_store").union(
        expected.selectExpr("*", "false")
    )
    return (
        Series.of(
            combined,
            ["symbol"],
            ["ts"],
            reduce=flag_expected_bars,
            sized_by=_union_symbols(store, history),
        )
        .running(run=RunningAggregate("sum", "int(was_stored)"))
        .rows()
        .filter("NOT was_stored")
        .groupBy("symbol", "run")
        .agg(
            expr("min(ts) AS first_ts"),
            expr("max(ts) AS last_ts"),
            expr("count(*) AS n_missed"),
        )
        .drop("run")
    )


def reconcile(store: DataFrame, history: DataFrame) -> DataFrame:
    """Compare the latest versions of the stored and the downloaded bars, per symbol and UTC day.

    Prices are compared as 32-bit floats because stored prices only have that precision.
    """

    def normalize(df: DataFrame, version_col: str, is_live: bool) -> DataFrame:
        return nullify_non_finite(df).select(
            *BAR_KEY,
            lit(is_live).alias("is_live"),
            col(version_col).alias("version"),
            *[col(name).cast("float") for name in PRICES],
            "volume",
        )

    def compare_sources(df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*BAR_KEY).orderBy("is_live")
        values = struct(struct(*PRICES).alias("prices"), "volume")
        paired = (
            get_latest_versions(df, [*BAR_KEY, "is_live"], "version")
            .withColumns({"own": values, "vendor": lag(values).over(window)})
            .withColumn("paired", expr("vendor IS NOT NULL"))
        )
        return paired.groupBy("symbol", utc_date("ts").alias("day")).agg(
            expr("count_if(is_live) - count_if(paired) AS n_store_only"),
            expr("count_if(NOT is_live) - count_if(paired) AS n_history_only"),
            expr("count_if(paired) AS n_matched"),
            expr(
                "count_if(paired AND NOT own.prices <=> vendor.prices) AS n_price_differs"
            ),
            expr(
                "count_if(paired AND NOT own.volume <=> vendor.volume) AS n_volume_differs"
            ),
        )

    live = normalize(filter_valid_timestamps(store), "pred_id", is_live=True)
    vendor = normalize(history, "bar_id", is_live=False)
    return apply_with_shared_shuffle(
        live.union(vendor),
        ["symbol"],
        compare_sources,
        sized_by=_union_symbols(store, history),
    )


def measure_precision_loss(history: DataFrame) -> DataFrame:
    """Measure per-symbol price error and volume overflow from casting complete bars to 32 bits."""
    errors = {name: F.abs(round_to_float32(name) - col(name)) for name in PRICES}
    return (
        drop_incomplete(history)
        .withColumns({**errors, "volume": int32_or_null("volume")})
        .withColumn("error", greatest(*PRICES))
        .groupBy("symbol")
        .agg(
            expr("count(*) AS n_rows"),
            expr("count_if(error > 0) AS n_changed"),
            expr("max(error) AS max_error"),
            expr("avg(close) AS mean_close_error"),
            expr("count_if(volume IS NULL) AS n_volume_overflow"),
        )
    )


def measure_serving_skew(history: DataFrame, models: DataFrame) -> DataFrame:
    """Measure how each symbol's predictions differ between 32-bit and full-precision prices.

    Collinear prices can give a model large weights of opposite sign, which amplify rounding error.
    Bars whose volume overflows int32 are counted as rejected, as they would be during scoring.
    """
    shift = sum(
        col(f"w_{name}") * (round_to_float32(name) - col(name)) for name in PRICES
    )
    return (
        lookup_join(
            drop_incomplete(history), get_latest_models(models), ["symbol"], "inner"
        )
        .withColumn("shift", when(int32_or_null("volume").isNotNull(), F.abs(shift)))
        .groupBy("symbol", "model_id")
        .agg(
            expr("count(shift) AS n_scored"),
            expr("count(*) - count(shift) AS n_rejected"),
            expr("avg(shift) AS mean_shift"),
            expr("max(shift) AS max_shift"),
            expr("max(10000 * try_divide(shift, abs(close))) AS max_shift_bp"),
        )
    )


def profile_timestamp_strings(store: DataFrame) -> DataFrame:
    """Group stored timestamp strings by date and offset, counting mismatches with the UTC date."""
    error_label = "IF(coalesce(ts_text, '') = '', 'missing', 'invalid')"
    value_counts = store.groupBy("ts_text").agg(count("*").alias("n_rows"))
    return (
        with_parsed_time(value_counts)
        .withColumn(
            "other_day", utc_date("ts").cast("string") != expr("left(ts_text, 10)")
        )
        .groupBy(
            expr(f"IF(ts IS NULL, {error_label}, left(ts_text, 10)) AS date_prefix"),
            expr(f"IF(ts IS NULL, {error_label}, right(ts_text, 6)) AS offset_text"),
        )
        .agg(
            expr("sum(n_rows) AS n_rows"),
            expr("sum(IF(other_day, n_rows, 0)) AS n_other_day"),
            expr("min(ts_text) AS min_text"),
            expr("max(ts_text) AS max_text"),
        )
    )


def check_coverage(
    messages: DataFrame, store: DataFrame, history: DataFrame, models: DataFrame
) -> DataFrame:
    """Report which tables contain each symbol and whether its live bars can be scored."""
    tables = {
        "in_messages": with_default_symbol(messages),
        "in_store": store,
        "in_history": history,
        "has_model": models,
    }
    symbol_sources = reduce(
        DataFrame.union,
        [df.selectExpr("symbol", f"'{flag}' AS seen") for flag, df in tables.items()],
    )
    flags = [expr(f"bool_or(seen = '{flag}') AS {flag}") for flag in tables]
    status = """CASE WHEN NOT in_messages THEN 'idle'
                     WHEN has_model THEN 'ready'
                     WHEN in_history THEN 'trainable'
                     ELSE 'unknown' END"""
    return (
        symbol_sources.groupBy("symbol").agg(*flags).withColumn("status", expr(status))
    )


def _union_symbols(store: DataFrame, history: DataFrame) -> DataFrame:
    return store.select("symbol").union(history.select("symbol"))


def history_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the history bars that fail data-quality checks, per symbol and day."""
    return check_history_quality(BAR_HISTORY.load(spark, data_dir))


def symbol_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the freshness of each symbol's stored data."""
    return measure_freshness(PREDICTIONS.load(spark, data_dir))


def find_feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive vendor bars that are missing from the prediction store."""
    return find_outages(
        BAR_HISTORY.load(spark, data_dir), PREDICTIONS.load(spark, data_dir)
    )


def reconcile_store_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the scored live bars with the vendor's final bars, per symbol and day."""
    return reconcile(
        PREDICTIONS.load(spark, data_dir), BAR_HISTORY.load(spark, data_dir)
    )


def narrowing_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the precision lost between 64-bit training values and 32-bit scoring values."""
    return measure_precision_loss(BAR_HISTORY.load(spark, data_dir))


def serving_skew_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the training-serving skew that 32-bit inputs cause in each symbol's latest model."""
    history = BAR_HISTORY.load(spark, data_dir)
    models = SAVED_MODELS.load(spark, data_dir)
    return measure_serving_skew(history, models)


def timestamp_text_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the stored timestamp strings by date prefix and UTC offset."""
    return profile_timestamp_strings(PREDICTIONS.load(spark, data_dir))


def symbol_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each symbol's table coverage, flagging live symbols that have no model."""
    tables = (BAR_MESSAGES, PREDICTIONS, BAR_HISTORY, SAVED_MODELS)
    return check_coverage(*[table.load(spark, data_dir) for table in tables])

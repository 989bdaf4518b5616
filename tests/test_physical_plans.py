"""Check physical plan properties that results and timings on small tables would not reveal."""

import pytest

from tests.support import at, physical_plan, sample_dir, settings
from tickloom import catalog
from tickloom.models.scoring import load_scorer
from tickloom.operators.messages import extract_valid_bars
from tickloom.plans.bars import select_period
from tickloom.sources.tables import BAR_HISTORY, BAR_MESSAGES, SAVED_MODELS

QUERIES = catalog.named_queries()


@pytest.fixture
def small_dir():
    return sample_dir("sf0.001")


@pytest.mark.parametrize(
    "name",
    [
        "chronological_split",
        "daily_summary",
        "moving_average_crossovers",
        "reconcile_store_with_history",
        "resample_bars",
        "score_with_model_in_force",
        "signal_backtest",
    ],
)
def test_unskewed_data_is_shuffled_once_and_timestamps_parsed_once(
    spark, small_dir, name
):
    plan = physical_plan(QUERIES[name](spark, small_dir))
    assert plan.count("Exchange ") == 1
    assert plan.count("RLIKE") <= 1


def test_scoring_avoids_shuffles_and_python_udfs_and_decodes_once(spark, small_dir):
    score = load_scorer(spark, SAVED_MODELS.path(small_dir))
    plan = physical_plan(score(extract_valid_bars(BAR_MESSAGES.load(spark, small_dir))))
    assert "hashpartitioning" not in plan and "Python" not in plan
    assert plan.count("from_json") == 1


def test_symbol_and_time_filters_are_pushed_down(spark, small_dir):
    filtered_df = select_period(
        BAR_HISTORY.load(spark, small_dir), symbols=["A", "B"], start=at()
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = physical_plan(filtered_df.select("bar_id"))
    assert plan.count("In(symbol, [A,B])") == plan.count("GreaterThanOrEqual(ts,") == 2
    assert "close" not in plan


@pytest.mark.parametrize("name", ["ema_macd", "rsi_and_atr", "predict_holdout_bars"])
def test_large_series_is_materialized_once(spark, small_dir, as_if_huge, name):
    result = QUERIES[name](spark, small_dir)
    plan = physical_plan(result)
    assert (
        max(plan.count("Exchange "), plan.count("FileScan")) <= 2
        and plan.count("Window ") <= 1
    )
    assert not any("bar_history" in path for path in result.inputFiles())

"""Splitting a hot key must give exactly the same result as a single window partition per key."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lag, last, lead, spark_partition_id

from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    make_df,
    physical_plan,
    to_dicts,
    settings,
    to_sorted_tuples,
)
from tickloom.operators.series import RunningAggregate, Series
from tickloom.operators.skew import HotKeys, lookup_join, salted_join
from tickloom.operators.smoothing import with_decayed_sums
from tickloom.schemas import DOUBLE, LONG, STRING, schema
from tickloom.session import HOT_KEY_ROWS_CONF
from tickloom.sources.tables import Table

POINTS = Table("points", schema(key=STRING, time=LONG, position=LONG, value=DOUBLE))


def ordered_window():
    return Window.partitionBy("key").orderBy("time", "position")


def points(spark, n_rows):
    """Build skewed data: about half the rows share a key, and about half of those share a time."""
    rng = random.Random(n_rows)
    rows = [
        {
            "key": rng.choice(["hot", f"key {rng.randrange(200)}"]),
            "time": rng.choice([50, rng.randrange(100)]),
            "position": position,
            "value": rng.choice([None, None, float(rng.randrange(-50, 50))]),
        }
        for position in range(n_rows)
    ]
    return make_df(spark, POINTS, rows)


@pytest.mark.parametrize("n_rows", [30, 1500])
def test_sliding_windows_span_slices_of_any_size(spark, as_if_huge, n_rows):
    def build_window_columns(window):
        return {
            "far_back": lag("position", 7).over(window),
            "ahead": lead("position", 3).over(window),
            "total": F.sum("value").over(window.rowsBetween(-7, 3)),
        }

    df = points(spark, n_rows)
    series = Series.of(df, ["key"], ["time", "position"])
    assert series.sliced is not None
    expected = to_dicts(df.withColumns(build_window_columns(ordered_window())))
    assert_same_rows(
        series.sliding(build_window_columns, before=7, after=3).rows(), expected
    )


@pytest.mark.parametrize("n_rows", [30, 1500])
def test_running_aggregates_accumulate_across_slices(spark, as_if_huge, n_rows):
    agg_funcs = {
        "sum": F.sum,
        "min": F.min,
        "max": F.max,
        "last": lambda name: last(name, True),
    }
    frame_ends = {"before": -1, "through": 0, "all": Window.unboundedFollowing}
    aggregates = {
        f"{agg}_{span}": RunningAggregate(agg, "value", span)
        for agg in agg_funcs
        for span in frame_ends
    }
    expected_columns = {
        f"{agg}_{span}": agg_func("value").over(
            ordered_window().rowsBetween(Window.unboundedPreceding, end)
        )
        for agg, agg_func in agg_funcs.items()
        for span, end in frame_ends.items()
    }
    df = points(spark, n_rows)
    series = Series.of(df, ["key"], ["time", "position"])
    assert_same_rows(
        series.running(**aggregates).rows(), to_dicts(df.withColumns(expected_columns))
    )


def test_hot_key_slice_size_is_bounded_despite_tied_times(spark, as_if_huge):
    series = Series.of(points(spark, 1500), ["key"], ["time", "position"])
    assert series.whole.filter("key = 'hot'").isEmpty()
    assert (
        max(n for _, n in to_sorted_tuples(series.sliced.groupBy("_slice").count()))
        < 1500 / 8
    )


def test_hot_key_is_not_over_partitioned(spark):
    with settings(
        spark, {HOT_KEY_ROWS_CONF: "400", "spark.sql.shuffle.partitions": "200"}
    ):
        series = Series.of(points(spark, 1500), ["key"], ["time", "position"])
    n_slices = series.sliced.select("_slice").distinct().count()
    assert 2 <= n_slices <= max(3, spark.sparkContext.defaultParallelism)


def test_uniformly_distributed_keys_are_not_hot(spark, as_if_huge):
    assert not HotKeys.find(spark.range(10_000).selectExpr("id % 1000 AS key"), ["key"])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_above_broadcast_threshold_matches_regular_join(
    spark, as_if_huge, how
):
    df = points(spark, 300)
    lookup_df = (
        df.filter("position % 3 = 0").groupBy("key").agg(F.max("time").alias("newest"))
    )
    joined_df = lookup_join(df, lookup_df, ["key"], how)
    assert "Broadcast" not in physical_plan(joined_df)
    assert_same_rows(joined_df, to_dicts(df.join(lookup_df, "key", how)))


def test_salted_join_distributes_hot_key_across_partitions(spark):
    with settings(spark, {**LARGE_SCALE_CONF, "spark.sql.adaptive.enabled": "false"}):
        df = points(spark, 1500)
        joined_df = salted_join(df, df.groupBy("key").count(), ["key"], "inner")
        partition_counts = to_sorted_tuples(
            joined_df.groupBy(spark_partition_id()).count()
        )
    assert max(n for _, n in partition_counts) < 1500 / 3


@pytest.mark.parametrize("decay", [0.01, 13 / 14, 0.999])
def test_decayed_sums_match_recurrence(spark, decay):
    rng = random.Random(1)
    rows, expected, decayed_sum = [], [], 0.0
    for position in range(1, 3500):
        row = {"key": "A", "time": 0, "position": position, "value": rng.gauss(0, 1)}
        decayed_sum = decay * decayed_sum + row["value"]
        rows.append(row)
        expected.append(row | {"value": decayed_sum})
    assert_same_rows(
        with_decayed_sums(make_df(spark, POINTS, rows), ["key"], {"value": decay}),
        expected,
    )


def test_decayed_sums_do_not_truncate_long_history(spark):
    df = spark.range(1, 5002).selectExpr(
        "'A' AS key", "id AS position", "double(id = 1) AS u"
    )
    last_row = (
        with_decayed_sums(df, ["key"], {"u": 13 / 14}).filter("position = 5001").first()
    )
    assert last_row.u == pytest.approx((13 / 14) ** 5000, rel=1e-9, abs=0)

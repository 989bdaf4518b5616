from bisect import bisect_left, bisect_right

import pytest

from tests.support import connect_duckdb, to_dicts, to_sorted_tuples
from tickloom.catalog import prepend_definitions
from tickloom.plans import estimates


def exact(data_dir, sql):
    return (
        connect_duckdb(data_dir)
        .sql(prepend_definitions(sql))
        .to_arrow_table()
        .to_pylist()
    )


def assert_is_quantile(estimate, q, sorted_values):
    min_rank = bisect_left(sorted_values, estimate) + 1
    max_rank = bisect_right(sorted_values, estimate)
    tolerance = 0.01 * len(sorted_values) + 1
    assert min_rank <= max_rank
    assert min_rank - tolerance <= q * len(sorted_values) <= max_rank + tolerance


def test_price_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    groups = exact(
        data_dir,
        """-- uses: counted_ticks
        SELECT symbol, ts::DATE AS day, list(price ORDER BY price) AS prices
        FROM counted_ticks GROUP BY ALL ORDER BY symbol, day""",
    )
    result = estimates.approx_trade_price_quantiles(spark, data_dir).orderBy(
        "symbol", "day"
    )
    for row, group in zip(to_dicts(result), groups, strict=True):
        assert (row["symbol"], row["day"]) == (group["symbol"], group["day"])
        assert row["n_ticks"] == len(group["prices"])
        for name, q in {"p05": 0.05, "p50": 0.5, "p95": 0.95}.items():
            assert_is_quantile(row[name], q, group["prices"])


def test_delay_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    groups = exact(
        data_dir,
        """-- uses: scored_messages
        SELECT date_trunc('hour', received_at) AS hour,
               list_sort(list(floor((epoch_us(received_at) - epoch_us(ts)) / 1000))) AS delays
        FROM scored_messages GROUP BY ALL ORDER BY hour""",
    )
    result = estimates.approx_message_delay_quantiles(spark, data_dir).orderBy(
        "hour_start"
    )
    for row, group in zip(to_dicts(result), groups, strict=True):
        delays = group["delays"]
        assert row["hour_start"] == group["hour"]
        assert (row["n_messages"], row["max_ms"]) == (len(delays), delays[-1])
        assert_is_quantile(row["p50_ms"], 0.5, delays)
        assert_is_quantile(row["p95_ms"], 0.95, delays)


def test_small_distinct_counts_are_exact(spark, data_dir):
    expected = exact(
        data_dir,
        """-- uses: timed_store
        SELECT day, count(*) AS n_rows,
               count(DISTINCT (symbol, ts)) AS est_bars,
               count(DISTINCT symbol) AS est_symbols,
               (SELECT count(DISTINCT symbol) FROM timed_store WHERE day <= t.day)
                   AS est_symbols_to_date
        FROM timed_store t GROUP BY day ORDER BY day""",
    )
    assert (
        to_dicts(estimates.approx_distinct_bars(spark, data_dir).orderBy("day"))
        == expected
    )


def test_large_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    def make_store_df(ts_text):
        return spark.range(200_000).selectExpr(
            "string(id) AS symbol", f"'{ts_text}' AS ts_text"
        )

    def estimate_counts(df):
        return to_sorted_tuples(
            estimates.estimate_distinct(estimates.build_daily_sketches(df))
        )[0][2:]

    unique_df = make_store_df("2025-11-03 15:00:00+00:00")
    duplicated_df = unique_df.union(
        make_store_df("2025-11-03 10:00:00-05:00")
    ).repartition(3)
    assert estimate_counts(unique_df) == pytest.approx((200_000,) * 3, rel=0.05)
    assert estimate_counts(duplicated_df) == estimate_counts(unique_df)

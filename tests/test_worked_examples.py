"""Tests that check reports against hand-calculated results on small tables."""

from itertools import accumulate

import pytest

from tests.support import NAN, assert_same_rows, at, bar, stored, write_data_dir
from tickloom import catalog

QUERIES = catalog.named_queries()


@pytest.fixture
def check(spark, tmp_path):
    def check_report(query_name, expected, **tables):
        result = QUERIES[query_name](spark, write_data_dir(tmp_path, tables))
        assert_same_rows(
            result, [dict(zip(result.columns, row, strict=True)) for row in expected]
        )

    return check_report


def test_ema_and_macd_apply_smoothing_factors(check):
    # 351 = 13 * 27, so smoothing factors of 2/13 and 2/27 give first updates of 54 and 26.
    fast_ema = 54 + 297 * 2 / 13
    slow_ema = 26 + 325 * 2 / 27
    expected = [
        ("A", at(0), 0.0, 0.0, 0.0, 0.0),
        ("A", at(1), 54.0, 26.0, 28.0, 5.6),
        (
            "A",
            at(900),
            fast_ema,
            slow_ema,
            fast_ema - slow_ema,
            5.6 + (fast_ema - slow_ema - 5.6) / 5,
        ),
    ]
    revised_bars = [bar(2, 1, 7.0), bar(3, 1, 351.0), bar(4, 2, 9.0), bar(5, 2, NAN)]
    check(
        "ema_macd",
        expected,
        bar_history=[bar(1, 0, 0.0), *revised_bars, bar(6, 900, 351.0)],
    )


def test_rsi_and_atr_are_seeded_with_14_period_mean(check):
    # Seven gains of 3 and seven losses of 1 give means of 1.5 and 0.5, followed by a loss of 14.
    closes = accumulate([100.0, *[3, -1] * 7, -14])
    avg_gain = 1.5 * 13 / 14
    avg_loss = 0.5 * 13 / 14 + 1
    expected = [
        *[("A", at(n), None, None) for n in range(14)],
        ("A", at(14), 75.0, 2.0),
        ("A", at(15), 100 * avg_gain / (avg_gain + avg_loss), 2 * 13 / 14 + 1),
    ]
    check(
        "rsi_and_atr",
        expected,
        bar_history=[bar(n, n, c) for n, c in enumerate(closes)],
    )


def test_signal_backtest_is_long_only_when_prediction_exceeds_close(check):
    # Long positions: 10 to 20, 20 to 15 and 30 to 12. Equity curve: 2, 1.5, 1.5, 0.6.
    bars = [
        (10.0, 11.0),
        (20.0, 21.0),
        (15.0, 15.0),
        (0.0, 9.0),
        (30.0, 31.0),
        (12.0, 99.0),
    ]
    store = [
        stored(n, n, close, predicted_price=prediction)
        for n, (close, prediction) in enumerate(bars)
    ]
    check("signal_backtest", [("A", 4, 3, 2, 0.6, 1.2, 0.3)], predictions=store)


def test_market_beta_recovers_known_betas(check):
    # The betas 5, 1, -2 and 0 average to 1, so the mean return across symbols is the input return.
    market_returns = [0.01, -0.02, 0.015] * 10
    betas = {"A": 5, "B": 1, "C": -2, "D": 0}
    history = []
    for symbol, beta in betas.items():
        closes = accumulate(
            market_returns, lambda close, ret: close * (1 + beta * ret), initial=50.0
        )
        history += [
            bar(len(history) + n, n, close, symbol) for n, close in enumerate(closes)
        ]
    expected = [("A", 30, 5.0, 1.0), ("B", 30, 1.0, 1.0), ("C", 30, -2.0, -1.0)]
    check("market_beta", [*expected, ("D", 30, 0.0, None)], bar_history=history)


def test_outages_span_overnight_gaps_and_end_at_latest_stored_timestamp(check):
    minutes = [0, 1, 2, 1440, 1441, 1442, 1443, 1444]
    history = [
        *(bar(n, minute) for n, minute in enumerate(minutes)),
        bar(9, 5, NAN, "B"),
    ]
    store = [stored(1, 0), stored(2, 1441), stored(3, 1443, symbol="C")]
    expected = [
        ("A", at(1), at(1440), 3),
        ("A", at(1442), at(1443), 2),
        ("B", at(5), at(5), 1),
    ]
    check("find_feed_outages", expected, bar_history=history, predictions=store)


def test_equal_volumes_share_a_decile(check):
    # Of the five non-null volumes, zero are below 1, three are below 7 and four are below 9.
    bars = [(1, 11.0), (1, 7.0), (1, NAN), (7, None), (9, 10.5), (None, 99.0)]
    store = [
        stored(n, 0, volume=v, predicted_price=prediction)
        for n, (v, prediction) in enumerate(bars)
    ]
    expected = [(1, 3, 1, 1, 2.0), (7, 1, 7, 7, None), (9, 1, 9, 9, 0.5)]
    check("volume_deciles", expected, predictions=store)

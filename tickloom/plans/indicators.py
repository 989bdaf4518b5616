"""Technical indicators and risk measures, computed without look-ahead."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql.functions import avg, count, expr, lag, stddev_pop, unix_seconds, when

from tickloom.functions.numbers import is_finite
from tickloom.functions.times import add_minutes, utc_date
from tickloom.operators.cleaning import (
    drop_incomplete,
    final_bars,
    get_latest_versions,
    with_day,
)
from tickloom.operators.series import RunningAggregate, Series
from tickloom.operators.skew import lookup_join, apply_with_shared_shuffle
from tickloom.operators.smoothing import with_decayed_sums
from tickloom.operators.symbols import history_series, store_series
from tickloom.sources.tables import BAR_HISTORY, PREDICTIONS
from tickloom.storage import materialize

_CROSSOVER_MARGIN = 1e-7


def with_rolling_means(
    store: DataFrame, n_bars: int = 20, minutes: int = 30
) -> DataFrame:
    """Add the previous close, row- and time-based moving averages, and cumulative daily volume."""

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        range_window = window.orderBy(unix_seconds("ts")).rangeBetween(-60 * minutes, 0)
        return {
            "previous_close": lag("close").over(window),
            "previous_day": lag("day").over(window),
            f"mean_{n_bars}_bars": avg("close").over(window.rowsBetween(1 - n_bars, 0)),
            f"mean_{minutes}_minutes": avg("close").over(range_window),
        }

    is_new_day = "previous_day IS DISTINCT FROM day"
    return (
        store_series(store, keep=is_finite("close"))
        .with_columns(day=utc_date("ts"), volume=expr("coalesce(volume, 0)"))
        # Stored timestamps have one-second precision, which bounds the rows in the range window.
        .sliding(build_window_columns, before=max(n_bars, 60 * minutes))
        .running(total=RunningAggregate("sum", "volume"))
        .running(
            before_today=RunningAggregate(
                "last", f"IF({is_new_day}, total - volume, NULL)"
            )
        )
        .rows()
        .selectExpr(
            "symbol",
            "ts",
            "close",
            "previous_close",
            f"mean_{n_bars}_bars",
            f"mean_{minutes}_minutes",
            "total - before_today AS day_volume",
        )
    )


def with_bands(bars: Series, n_bars: int = 20, n_stddevs: float = 2) -> DataFrame:
    """Compute Bollinger Bands at `n_stddevs` standard deviations over the last `n_bars` closes."""

    def build_band_columns(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(1 - n_bars, 0)
        is_full_window = count("*").over(frame) == n_bars
        return {
            "middle_band": when(is_full_window, avg("close").over(frame)),
            "half_width": n_stddevs * stddev_pop("close").over(frame),
        }

    return (
        bars.sliding(build_band_columns, before=n_bars - 1)
        .rows()
        .selectExpr(
            "symbol",
            "ts",
            "close",
            "middle_band",
            "middle_band + half_width AS upper_band",
            "middle_band - half_width AS lower_band",
        )
    )


def with_macd(
    bars: Series, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute the fast and slow EMAs of the close, their difference `macd`, and its EMA `signal`.

    An EMA lags the close by an exponentially decayed sum of the price changes. An EMA of an EMA is
    a fixed linear combination of the two single EMAs, so all three are computed in one pass.
    """
    if signal in (fast, slow):
        raise ValueError(
            "the signal length must differ from the fast and the slow length"
        )
    periods = {"fast_lag": fast, "slow_lag": slow, "signal_lag": signal}
    decays = {name: 1 - 2 / (period + 1) for name, period in periods.items()}
    changes = (
        bars.with_previous(previous="close")
        .numbered()
        .rows()
        .selectExpr(
            "symbol",
            "ts",
            "position",
            "close",
            *[
                f"{r!r}D * coalesce(previous - close, 0) AS {name}"
                for name, r in decays.items()
            ],
        )
    )

    def build_signal_term(name: str) -> str:
        outer, inner = decays["signal_lag"], decays[name]
        return f"{(1 - outer) * inner / (inner - outer)!r}D * ({name} - signal_lag)"

    return with_decayed_sums(changes, ["symbol"], decays).selectExpr(
        "symbol",
        "ts",
        f"close + fast_lag AS ema_{fast}",
        f"close + slow_lag AS ema_{slow}",
        "fast_lag - slow_lag AS macd",
        f"{build_signal_term('fast_lag')} - {build_signal_term('slow_lag')} AS signal",
    )


def with_rsi_and_atr(bars: Series, n_bars: int = 14) -> DataFrame:
    """Compute the relative strength index and average true range using Wilder's smoothing.

    Smoothing is seeded with the simple mean of the first `n_bars` changes. Those changes are scaled
    up to offset their decay during warm-up, so one decayed sum covers both seeding and smoothing.
    """
    decay = 1 - 1 / n_bars
    weight = f"pow({decay!r}D, least(position - {n_bars + 1}, 0)) / {n_bars}"
    measures = {
        "gain": "greatest(close - previous, 0)",
        "loss": "greatest(previous - close, 0)",
        "true_range": "greatest(high - low, abs(high - previous), abs(low - previous))",
    }
    changes = (
        bars.with_previous(previous="close")
        .numbered()
        .rows()
        .selectExpr(
            "symbol",
            "ts",
            "position",
            *[
                f"IF(position > 1, {sql} * {weight}, 0) AS {name}"
                for name, sql in measures.items()
            ],
        )
    )
    return with_decayed_sums(
        changes, ["symbol"], dict.fromkeys(measures, decay)
    ).selectExpr(
        "symbol",
        "ts",
        f"IF(position > {n_bars}, 100 * try_divide(gain, gain + loss), NULL) AS rsi",
        f"IF(position > {n_bars}, true_range, NULL) AS atr",
    )


def find_crossovers(bars: Series, fast: int = 5, slow: int = 20) -> DataFrame:
    """Return bars where the `fast`-bar moving average of the close crosses the `slow`-bar one."""

    def build_moving_averages(window: WindowSpec) -> dict[str, Column]:
        slow_frame = window.rowsBetween(1 - slow, 0)
        return {
            "fast": avg("close").over(window.rowsBetween(1 - fast, 0)),
            "slow": when(
                count("*").over(slow_frame) == slow, avg("close").over(slow_frame)
            ),
        }

    side_sql = f"""CASE WHEN fast - slow > {_CROSSOVER_MARGIN} THEN 'up'
                    WHEN slow - fast > {_CROSSOVER_MARGIN} THEN 'down' END"""
    return (
        bars.sliding(build_moving_averages, before=max(fast, slow) - 1)
        .with_columns(side=expr(side_sql))
        .running(earlier_side=RunningAggregate("last", "side", "before"))
        .rows()
        .filter("side != earlier_side")
        .select("symbol", "ts", "side", "fast", "slow")
    )


def measure_volatility(history: DataFrame) -> DataFrame:
    """Compute realised volatility, largest move and maximum drawdown per symbol and UTC day."""

    def clean_bars(df: DataFrame) -> DataFrame:
        latest_versions = get_latest_versions(df, ["symbol", "day", "ts"], "bar_id")
        return drop_incomplete(latest_versions).filter("close > 0")

    bars_with_day = with_day(history)
    return (
        Series.of(bars_with_day, ["symbol", "day"], ["ts"], reduce=clean_bars)
        .with_previous(previous="close")
        .running(peak=RunningAggregate("max", "close"))
        .rows()
        .filter("previous IS NOT NULL")
        .withColumn("move", expr("ln(close / previous)"))
        .groupBy("symbol", "day")
        .agg(
            expr("count(*) AS n_returns"),
            expr("sqrt(sum(move * move)) AS volatility"),
            expr("max(abs(move)) AS largest_move"),
            expr("max(1 - close / peak) AS max_drawdown"),
        )
    )


def minute_returns(history: DataFrame) -> DataFrame:
    """Compute each symbol's simple returns (`gain`) between positive closes exactly a minute apart."""
    return (
        final_bars(history)
        .filter("close > 0")
        .withColumn("next_minute", add_minutes("ts", 1))
        .selectExpr(
            "symbol",
            "stack(2, ts, close, NULL, next_minute, NULL, close) AS (ts, now, before)",
        )
        .groupBy("symbol", "ts")
        .agg(expr("max(now) / max(before) - 1 AS gain"))
        .filter("gain IS NOT NULL")
    )


def measure_beta(history: DataFrame, min_returns: int = 30) -> DataFrame:
    """Regress each symbol's minute returns on the mean return of all symbols in the same minute."""
    returns = materialize(
        apply_with_shared_shuffle(history, ["symbol"], minute_returns)
    )
    market_returns = returns.groupBy("ts").agg(avg("gain").alias("market"))
    return (
        lookup_join(returns, market_returns, ["ts"], "inner")
        .groupBy("symbol")
        .agg(
            expr("count(*) AS n_returns"),
            expr("covar_pop(gain, market) AS covariance"),
            expr(
                "IF(min(market) < max(market), stddev_pop(market), NULL) AS market_sd"
            ),
            expr("IF(min(gain) < max(gain), stddev_pop(gain), NULL) AS own_sd"),
        )
        .filter(f"n_returns >= {min_returns}")
        .selectExpr(
            "symbol",
            "n_returns",
            "try_divide(covariance, market_sd * market_sd) AS beta",
            "try_divide(covariance, market_sd * own_sd) AS correlation",
        )
    )


def rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored bars with the previous close, two moving averages and cumulative daily volume."""
    return with_rolling_means(PREDICTIONS.load(spark, data_dir))


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 20-bar moving average with bands two standard deviations above and below it."""
    return with_bands(history_series(BAR_HISTORY.load(spark, data_dir)))


def ema_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12- and 26-bar EMAs, the MACD and its 9-bar signal line."""
    return with_macd(history_series(BAR_HISTORY.load(spark, data_dir)))


def rsi_and_atr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar relative strength index and average true range."""
    return with_rsi_and_atr(history_series(BAR_HISTORY.load(spark, data_dir)))


def moving_average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars where a symbol's 5-bar moving average crosses its 20-bar moving average."""
    return find_crossovers(history_series(BAR_HISTORY.load(spark, data_dir)))


def daily_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily realised volatility and maximum drawdown."""
    return measure_volatility(BAR_HISTORY.load(spark, data_dir))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's market beta and correlation from one-minute returns."""
    return measure_beta(BAR_HISTORY.load(spark, data_dir))

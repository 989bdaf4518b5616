-- uses: stored_bars
WITH periods AS (
    SELECT symbol, ts, close,
           lead(close) OVER (PARTITION BY symbol ORDER BY ts) AS next_close,
           (isfinite(predicted_price) AND predicted_price > close) IS TRUE AS held
    FROM stored_bars
    WHERE isfinite(close) AND close > 0
    QUALIFY next_close IS NOT NULL
), equities AS (
    SELECT *,
           product(if(held, next_close / close, 1)) OVER in_order AS equity,
           held AND lag(held) OVER in_order IS NOT TRUE AS enters
    FROM periods
    WINDOW in_order AS (PARTITION BY symbol ORDER BY ts)
), peaks AS (
    SELECT *, greatest(1, max(equity) OVER (PARTITION BY symbol ORDER BY ts)) AS peak FROM equities
)
SELECT symbol,
       count(*) AS n_periods,
       count(*) FILTER (held) AS n_held,
       count(*) FILTER (enters) AS n_entries,
       last(equity ORDER BY ts) AS final_equity,
       last(next_close ORDER BY ts) / first(close ORDER BY ts) AS hold_equity,
       min(equity / peak) AS worst_ratio
FROM peaks
GROUP BY symbol

-- uses: final_bars
SELECT symbol, day,
       count(change) AS n_returns,
       sqrt(sum(change * change)) AS volatility,
       max(abs(change)) AS largest_move,
       max(1 - close / peak) AS max_drawdown
FROM (
    SELECT *, ln(close / lag(close) OVER in_order) AS change, max(close) OVER in_order AS peak
    FROM final_bars
    WHERE close > 0
    WINDOW in_order AS (PARTITION BY symbol, day ORDER BY ts)
)
GROUP BY symbol, day
HAVING count(*) >= 2

-- uses: final_bars
WITH RECURSIVE changes AS MATERIALIZED (
    SELECT symbol, ts, place,
           greatest(close - previous, 0) AS gain,
           greatest(previous - close, 0) AS loss,
           greatest(high - low, abs(high - previous), abs(low - previous)) AS true_range
    FROM (
        SELECT *, row_number() OVER in_order AS place, lag(close) OVER in_order AS previous
        FROM final_bars
        WINDOW in_order AS (PARTITION BY symbol ORDER BY ts)
    )
), smoothed AS (
    SELECT symbol, max(place) AS place, avg(gain) AS up, avg(loss) AS down, avg(true_range) AS atr
    FROM changes
    WHERE place BETWEEN 2 AND 15
    GROUP BY symbol
    HAVING count(*) = 14
    UNION ALL
    SELECT c.symbol, c.place, (13 * up + gain) / 14, (13 * down + loss) / 14,
           (13 * atr + true_range) / 14
    FROM smoothed s JOIN changes c ON c.symbol = s.symbol AND c.place = s.place + 1
)
SELECT symbol, ts, 100 * up / nullif(up + down, 0) AS rsi, atr
FROM changes LEFT JOIN smoothed USING (symbol, place)

-- uses: final_bars
WITH means AS (
    SELECT symbol, ts,
           avg(close) OVER (in_order ROWS 4 PRECEDING) AS fast,
           avg(close) OVER (in_order ROWS 19 PRECEDING) AS slow
    FROM final_bars
    WINDOW in_order AS (PARTITION BY symbol ORDER BY ts)
    QUALIFY row_number() OVER in_order >= 20
)
SELECT symbol, ts, if(fast > slow, 'up', 'down') AS side, fast, slow
FROM means
WHERE abs(fast - slow) > 1e-7
QUALIFY (fast > slow) != lag(fast > slow) OVER (PARTITION BY symbol ORDER BY ts)

-- uses: dated_history
SELECT *, lead(close) OVER in_order AS target, lead(ts) OVER in_order AS target_ts
FROM dated_history
WHERE complete
WINDOW in_order AS (PARTITION BY symbol ORDER BY ts, bar_id)
QUALIFY target IS NOT NULL

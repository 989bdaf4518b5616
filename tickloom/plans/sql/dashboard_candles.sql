-- uses: timed_store
SELECT pred_id, symbol, ts,
       row_number() OVER (PARTITION BY symbol ORDER BY ts, pred_id) AS position,
       open, high, low, close
FROM (
    SELECT * FROM timed_store QUALIFY ts >= max(ts) OVER (PARTITION BY symbol) - INTERVAL 5 MINUTE
)

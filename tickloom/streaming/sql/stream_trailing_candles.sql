-- uses: timed_store
SELECT symbol, ts, pred_id, open, high, low, close, count(*) OVER bar AS n_versions
FROM timed_store
WINDOW bar AS (PARTITION BY symbol, ts)
QUALIFY pred_id = max(pred_id) OVER bar
    AND ts >= max(ts) OVER (PARTITION BY symbol) - INTERVAL 60 MINUTE

-- uses: timed_store
SELECT * FROM timed_store QUALIFY pred_id = max(pred_id) OVER (PARTITION BY symbol, ts)

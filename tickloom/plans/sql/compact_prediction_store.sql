-- uses: timed_store
SELECT symbol, ts, pred_id, open, high, low, close, volume, predicted_price,
       count(*) OVER bar AS n_versions,
       min(pred_id) OVER bar AS first_pred_id,
       count(DISTINCT if(isfinite(close), close, NULL)) OVER bar AS n_closes
FROM timed_store
WINDOW bar AS (PARTITION BY symbol, ts)
QUALIFY pred_id = max(pred_id) OVER bar

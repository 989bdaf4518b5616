-- uses: stored_bars
SELECT (row_number() OVER (ORDER BY volume DESC, pred_id))::INTEGER AS position,
       pred_id, symbol, ts, close, volume
FROM stored_bars
WHERE volume IS NOT NULL
QUALIFY position BETWEEN 101 AND 200

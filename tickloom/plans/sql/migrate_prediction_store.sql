-- uses: clean_store
SELECT pred_id, symbol, ts, day,
       row_number() OVER (PARTITION BY symbol ORDER BY ts, pred_id) AS position,
       open, high, low, close, volume, predicted_price
FROM clean_store

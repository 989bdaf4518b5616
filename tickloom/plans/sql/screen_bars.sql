-- uses: clean_store
SELECT pred_id, symbol, ts, close, predicted_price, volume
FROM clean_store
WHERE predicted_price > close
  AND close BETWEEN 5 AND 500
  AND (volume >= 10000 OR volume IS NULL)
  AND isodow(day) <= 5
  AND symbol NOT LIKE '%.EA'

SELECT pred_id,
       (row_number() OVER (ORDER BY md5('42:' || pred_id), pred_id))::INTEGER AS position,
       symbol, ts_text, close, predicted_price
FROM predictions
QUALIFY position <= 200

-- uses: clean_store
SELECT symbol, pred_id, ts, close, predicted_price, volume,
       count(*) OVER (PARTITION BY symbol) AS n_rows
FROM clean_store
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, pred_id DESC) = 1

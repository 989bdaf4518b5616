-- uses: clean_store, scored_messages
WITH versions AS (
    SELECT symbol, ts, open, high, low, close, volume, pred_id AS id, 'stored' AS origin FROM clean_store
    UNION ALL
    SELECT symbol, ts, open, high, low, close, volume, msg_id, 'live' FROM scored_messages
)
SELECT symbol, ts, (ts AT TIME ZONE 'UTC')::DATE AS day, open, high, low, close, volume,
       intercept + w_open * open + w_high * high + w_low * low + w_close * close
           + w_volume * volume AS predicted_price,
       origin, count(*) OVER (PARTITION BY symbol, ts) AS n_versions
FROM versions LEFT JOIN current_models USING (symbol)
QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY origin, id DESC) = 1

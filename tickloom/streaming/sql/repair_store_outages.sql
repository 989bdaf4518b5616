-- uses: timed_store, current_models
WITH narrowed AS (
    SELECT symbol, date_trunc('second', h.ts) AS ts,
           try_cast(COLUMNS('^(open|high|low|close)$') AS FLOAT)::DOUBLE,
           try_cast(volume AS INTEGER)::BIGINT AS volume
    FROM bar_history h
    QUALIFY bar_id = max(bar_id) OVER (PARTITION BY symbol, date_trunc('second', h.ts))
)
SELECT symbol, ts, open, high, low, close, volume,
       intercept + w_open * open + w_high * high + w_low * low + w_close * close
           + w_volume * volume AS predicted_price
FROM narrowed ANTI JOIN timed_store USING (symbol, ts) LEFT JOIN current_models USING (symbol)
WHERE isfinite(open + high + low + close + volume)

-- uses: final_bars, current_models
WITH RECURSIVE path AS (
    SELECT symbol, 1 AS step, ts AS from_ts, model_id, close,
           intercept + w_open * open + w_high * high + w_low * low + w_close * close
               + w_volume * volume AS predicted_price
    FROM (SELECT * FROM final_bars QUALIFY ts = max(ts) OVER (PARTITION BY symbol))
    JOIN current_models USING (symbol)
    UNION ALL
    SELECT symbol, step + 1, from_ts, model_id, predicted_price,
           intercept + w_open * close + w_high * greatest(close, predicted_price)
               + w_low * least(close, predicted_price) + w_close * predicted_price
               + w_volume * volume
    FROM path
    JOIN current_models USING (symbol, model_id)
    JOIN (SELECT symbol, ts AS from_ts, volume FROM final_bars) USING (symbol, from_ts)
    WHERE step < 5
)
SELECT symbol, step, from_ts, model_id, predicted_price FROM path

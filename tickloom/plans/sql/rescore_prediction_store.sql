-- uses: finite_store, current_models
SELECT pred_id, symbol, ts_text, model_id,
       predicted_price AS old_price,
       intercept + w_open * open + w_high * high + w_low * low + w_close * close
           + w_volume * volume AS predicted_price
FROM finite_store LEFT JOIN current_models USING (symbol)

-- uses: checked_messages, current_models
SELECT msg_id, symbol, received_at, ts_text, ts, open, high, low, close, volume,
       intercept + w_open * open + w_high * high + w_low * low + w_close * close
           + w_volume * volume AS predicted_price
FROM checked_messages LEFT JOIN current_models USING (symbol)
WHERE reason IS NULL

-- uses: dated_history
SELECT bar_id, b.symbol, ts, model_id, saved_at,
       intercept + w_open * open + w_high * high + w_low * low + w_close * close
           + w_volume * volume AS predicted_price
FROM dated_history b LEFT JOIN saved_models m ON m.symbol = b.symbol AND saved_at <= ts
WHERE complete
QUALIFY row_number() OVER (PARTITION BY bar_id ORDER BY saved_at DESC, model_id DESC) = 1

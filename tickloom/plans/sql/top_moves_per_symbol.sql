-- uses: stored_bars
SELECT symbol,
       (row_number() OVER (PARTITION BY symbol ORDER BY abs(predicted_price - close) DESC, ts))
           ::INTEGER AS position,
       pred_id, ts, close, predicted_price,
       predicted_price - close AS predicted_move
FROM stored_bars
WHERE isfinite(close) AND isfinite(predicted_price)
QUALIFY position <= 3

-- uses: finite_store
SELECT pred_id, symbol,
       high - low AS bar_range,
       close * volume AS turnover,
       CASE WHEN open > 0 AND close > 0 THEN ln(close / open) END AS log_return,
       predicted_price - close AS predicted_move,
       100 * predicted_move / nullif(close, 0) AS predicted_pct,
       coalesce(['down', 'flat', 'up'][2 + sign(predicted_move)], 'unknown') AS direction
FROM finite_store

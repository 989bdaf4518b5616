-- uses: clean_store
SELECT b.pred_id, b.symbol, b.ts,
       count(r.pred_id) AS n_recent,
       max(r.high) AS recent_high,
       min(r.low) AS recent_low,
       avg(r.volume) AS recent_mean_volume,
       (b.close > max(r.high)) IS TRUE AS is_breakout
FROM clean_store b
LEFT JOIN clean_store r
       ON r.symbol = b.symbol AND r.ts >= b.ts - INTERVAL 15 MINUTE AND r.ts < b.ts
GROUP BY b.pred_id, b.symbol, b.ts, b.close

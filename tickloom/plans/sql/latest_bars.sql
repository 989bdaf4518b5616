-- uses: final_bars
SELECT bar_id, symbol, ts, open, high, low, close, volume
FROM final_bars
QUALIFY ts = max(ts) OVER (PARTITION BY symbol)

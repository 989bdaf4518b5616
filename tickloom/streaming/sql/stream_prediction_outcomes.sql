-- uses: live_bars
SELECT a.symbol, a.ts, a.close, a.predicted_price,
       b.close AS actual,
       a.predicted_price - b.close AS error
FROM live_bars a JOIN live_bars b ON b.symbol = a.symbol AND b.ts = a.ts + INTERVAL 1 MINUTE

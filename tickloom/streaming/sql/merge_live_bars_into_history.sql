-- uses: final_bars, live_bars
SELECT symbol, ts, l.open, l.high, l.low, l.close, l.volume,
       if(bar_id IS NULL, 'inserted', 'updated') AS origin, msg_id
FROM live_bars l LEFT JOIN final_bars USING (symbol, ts)
UNION ALL
SELECT symbol, ts, open, high, low, close, volume, 'history', NULL
FROM final_bars ANTI JOIN live_bars USING (symbol, ts)

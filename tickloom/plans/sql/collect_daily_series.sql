-- uses: stored_bars
SELECT symbol, day,
       count(*)::INTEGER AS n_bars,
       list(close ORDER BY ts) AS closes,
       list(floor((epoch(ts) - epoch(day)) / 60)::INTEGER ORDER BY ts) AS minutes_of_day,
       list(DISTINCT close ORDER BY close) AS price_levels
FROM stored_bars
WHERE isfinite(close)
GROUP BY ALL

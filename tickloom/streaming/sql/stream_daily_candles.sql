-- uses: live_bars
SELECT symbol, (ts AT TIME ZONE 'UTC')::DATE AS day,
       first(open ORDER BY ts) AS open,
       max(high) AS high,
       min(low) AS low,
       last(close ORDER BY ts) AS close,
       sum(volume)::BIGINT AS volume,
       count(*) AS n_bars
FROM live_bars
GROUP BY ALL

-- uses: final_bars
SELECT minutes, symbol, to_timestamp(floor(epoch(b.ts) / (60 * minutes)) * 60 * minutes) AS ts,
       first(open ORDER BY b.ts) AS open,
       max(high) AS high,
       min(low) AS low,
       last(close ORDER BY b.ts) AS close,
       sum(volume)::BIGINT AS volume,
       count(*) AS n_bars
FROM (SELECT *, unnest([5, 15, 60, 1440]) AS minutes FROM final_bars) b
GROUP BY 1, 2, 3

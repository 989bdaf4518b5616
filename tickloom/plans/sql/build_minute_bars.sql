-- uses: counted_ticks
SELECT symbol, date_trunc('minute', t.ts) AS ts,
       first(price ORDER BY t.ts, tick_id) AS open,
       max(price) AS high,
       min(price) AS low,
       last(price ORDER BY t.ts, tick_id) AS close,
       sum(size)::BIGINT AS volume,
       count(*) AS n_ticks
FROM counted_ticks t
GROUP BY 1, 2

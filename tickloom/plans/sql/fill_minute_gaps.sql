-- uses: dated_history
WITH bars AS (
    SELECT symbol, day, date_trunc('minute', ts) AS start, close, volume
    FROM dated_history
    QUALIFY bar_id = max(bar_id) OVER (PARTITION BY symbol, start) AND complete
), grid AS (
    SELECT symbol, unnest(generate_series(min(start), max(start), INTERVAL 1 MINUTE)) AS ts
    FROM bars
    GROUP BY symbol, day
)
SELECT grid.symbol, ts, close,
       if(ts = start, volume, 0) AS volume,
       ts != start AS is_filled,
       ((epoch(ts) - epoch(start)) / 60)::INTEGER AS age_minutes
FROM grid ASOF JOIN bars ON grid.symbol = bars.symbol AND ts >= start

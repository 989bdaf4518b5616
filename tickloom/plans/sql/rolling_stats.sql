-- uses: stored_bars
SELECT symbol, ts, close,
       lag(close) OVER in_order AS previous_close,
       avg(close) OVER (in_order ROWS 19 PRECEDING) AS mean_20_bars,
       avg(close) OVER (in_order RANGE INTERVAL 30 MINUTE PRECEDING) AS mean_30_minutes,
       (sum(coalesce(volume, 0)) OVER (PARTITION BY symbol, day ORDER BY ts))::BIGINT AS day_volume
FROM stored_bars
WHERE isfinite(close)
WINDOW in_order AS (PARTITION BY symbol ORDER BY ts)

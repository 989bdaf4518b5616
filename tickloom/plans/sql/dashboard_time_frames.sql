-- uses: clean_store
SELECT symbol, minutes,
       count(*) AS n_candles,
       min(ts) AS first_ts,
       max(ts) AS last_ts,
       first(open ORDER BY ts, pred_id) AS first_open,
       last(close ORDER BY ts, pred_id) AS last_close,
       max(high) AS max_high,
       min(low) AS min_low
FROM (
    SELECT *,
           max(ts) OVER (PARTITION BY symbol) AS anchor,
           unnest([1, 3, 5, 10, 15, 30, 60, 120, 240, 360, 720, 1440, 10080, 43200, 525600, 999999])
               AS minutes
    FROM clean_store
)
WHERE ts >= anchor - to_minutes(minutes)
GROUP BY ALL

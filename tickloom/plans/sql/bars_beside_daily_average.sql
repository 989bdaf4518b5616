-- uses: clean_store
WITH days AS (
    SELECT symbol, day,
           avg(close) AS day_mean,
           lag(avg(close)) OVER (PARTITION BY symbol ORDER BY day) AS previous_day_mean
    FROM clean_store
    GROUP BY symbol, day
)
SELECT pred_id, symbol, ts, close, day_mean, previous_day_mean,
       close / nullif(day_mean, 0) AS close_ratio
FROM clean_store JOIN days USING (symbol, day)

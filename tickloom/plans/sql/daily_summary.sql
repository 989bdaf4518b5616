-- uses: clean_store
SELECT symbol, day,
       count(*) AS n_rows,
       count(DISTINCT ts) AS n_bars,
       first(open ORDER BY ts, pred_id) AS first_open,
       last(close ORDER BY ts, pred_id) AS last_close,
       max(high) AS max_high,
       min(low) AS min_low,
       avg(close) AS mean_close,
       avg(predicted_price) AS mean_predicted,
       sum(volume)::BIGINT AS total_volume
FROM clean_store
GROUP BY ALL

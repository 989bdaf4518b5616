-- uses: clean_store
SELECT CASE WHEN grouping(symbol) = 0 THEN 'symbol' WHEN grouping(day) = 0 THEN 'day'
            ELSE 'all' END AS facet,
       coalesce(symbol, day::VARCHAR, 'all') AS member,
       count(*) AS n_rows,
       count(predicted_price) AS n_predicted,
       sum(volume)::BIGINT AS total_volume,
       avg(close) AS mean_close
FROM clean_store
GROUP BY GROUPING SETS ((symbol), (day), ())

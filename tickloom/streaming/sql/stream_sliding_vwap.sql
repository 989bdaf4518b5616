-- uses: on_time_ticks
SELECT symbol, to_timestamp((floor(epoch(ts) / 300) - steps_back) * 300) AS window_start,
       count(*) AS n_ticks,
       sum(size)::BIGINT AS volume,
       sum(price * size) / sum(size) AS vwap
FROM (SELECT *, unnest([0, 1, 2]) AS steps_back FROM on_time_ticks)
GROUP BY 1, 2

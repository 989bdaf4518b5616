-- uses: stored_bars
SELECT strftime(day, '%Y-%m') AS month,
       isodow(day)::INTEGER AS weekday,
       hour(ts AT TIME ZONE 'UTC')::INTEGER AS hour,
       count(*) AS n_bars,
       count(DISTINCT day) AS n_days,
       sum(volume)::BIGINT AS total_volume,
       avg(volume) AS mean_volume,
       ((SELECT max(day) FROM stored_bars) - max(day))::INTEGER AS days_ago
FROM stored_bars
GROUP BY 1, 2, 3

WITH bands AS (
    SELECT unnest([0, 1, 5, 10, 20, 50, 100, 200, 500]) AS lower_bound,
           unnest([1, 5, 10, 20, 50, 100, 200, 500, 1000]) AS upper_bound
)
SELECT coalesce(lower_bound || '-' || upper_bound, 'other') AS bucket,
       count(*) AS n_rows,
       count(DISTINCT symbol) AS n_symbols,
       count(*) / (SELECT count(*) FROM predictions) AS share
FROM predictions LEFT JOIN bands ON close >= lower_bound AND close < upper_bound
GROUP BY bucket

-- uses: timed_store
SELECT day,
       count(*) AS n_rows,
       count(DISTINCT (symbol, ts)) AS n_bars,
       count(DISTINCT symbol) AS n_symbols,
       (row_number() OVER (ORDER BY count(*) DESC, day))::INTEGER AS position
FROM timed_store
GROUP BY day

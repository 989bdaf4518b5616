-- uses: dated_history
SELECT symbol,
       count(*) AS n_rows,
       count(*) FILTER (list_max(errors) > 0) AS n_changed,
       max(list_max(errors)) AS max_error,
       avg(errors[4]) AS mean_close_error,
       count(*) FILTER (volume NOT BETWEEN -2147483648 AND 2147483647) AS n_volume_overflow
FROM (
    SELECT *, [abs(p::FLOAT::DOUBLE - p) FOR p IN [open, high, low, close]] AS errors
    FROM dated_history
    WHERE complete
)
GROUP BY symbol

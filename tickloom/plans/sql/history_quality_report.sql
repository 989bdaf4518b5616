-- uses: dated_history
SELECT symbol, day,
       count(*) AS n_rows,
       count(*) - count(DISTINCT ts) AS n_repeats,
       count(*) FILTER (ts != date_trunc('minute', ts)) AS n_off_minute,
       count(*) FILTER (NOT complete) AS n_incomplete,
       count(*) FILTER (
           complete AND NOT (open BETWEEN low AND high AND close BETWEEN low AND high)
       ) AS n_bad_range,
       count(*) FILTER (
           complete AND (open <= 0 OR high <= 0 OR low <= 0 OR close <= 0)
       ) AS n_bad_price,
       count(*) FILTER (complete AND volume < 0) AS n_bad_volume
FROM dated_history
GROUP BY ALL

-- uses: parsed_store
SELECT coalesce(problem, left(ts_text, 10)) AS date_prefix,
       coalesce(problem, right(ts_text, 6)) AS offset_text,
       count(*) AS n_rows,
       count(*) FILTER (day::VARCHAR != left(ts_text, 10)) AS n_other_day,
       min(ts_text) AS min_text,
       max(ts_text) AS max_text
FROM (
    SELECT *,
           CASE WHEN ts_text IS NULL OR ts_text = '' THEN 'missing'
                WHEN ts IS NULL THEN 'invalid' END AS problem
    FROM parsed_store
)
GROUP BY ALL

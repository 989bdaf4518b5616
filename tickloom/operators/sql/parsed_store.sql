SELECT *, (ts AT TIME ZONE 'UTC')::DATE AS day
FROM (
    SELECT *,
           CASE WHEN regexp_full_match(ts_text, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d[+-]\d\d:[0-5]\d')
                THEN try_strptime(ts_text, '%Y-%m-%d %H:%M:%S%z') END AS ts
    FROM predictions
)

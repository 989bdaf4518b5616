-- uses: web_requests, clean_store
WITH asked AS (
    SELECT request, unnest(regexp_extract(
        request,
        '^moving (average|highest|lowest) (open|high|low|close|volume|predicted price) over (\d+) bars(?: 📉)?$',
        ['statistic', 'field', 'digits']))
    FROM web_requests
), inputs AS (
    SELECT *, least(try_cast(digits AS DOUBLE), 1e15)::BIGINT AS k,
           CASE field WHEN 'open' THEN open WHEN 'high' THEN high WHEN 'low' THEN low
                      WHEN 'close' THEN close WHEN 'volume' THEN volume ELSE predicted_price END AS x
    FROM asked, clean_store
    WHERE try_cast(digits AS DOUBLE) > 0
)
SELECT request, pred_id, symbol, ts,
       CASE statistic WHEN 'average' THEN avg(x) OVER recent
                      WHEN 'highest' THEN max(x) OVER recent ELSE min(x) OVER recent END AS value
FROM inputs
WINDOW recent AS (PARTITION BY request, symbol ORDER BY ts, pred_id ROWS k - 1 PRECEDING)

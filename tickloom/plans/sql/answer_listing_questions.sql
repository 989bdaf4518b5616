-- uses: web_requests, finite_store
WITH asked AS (
    SELECT request, '(open|high|low|close|volume|predicted price)' AS fields,
           regexp_extract(request, '^show the top (\d+) bars by ' || fields || '$', 1) AS k,
           regexp_extract(request, '^how far is the "forecast" from ' || fields || ' for ([^ ]+)$', 2) AS s,
           regexp_extract(request, fields) AS field
    FROM web_requests
), listed AS (
    SELECT *, CASE field WHEN 'open' THEN open WHEN 'high' THEN high WHEN 'low' THEN low
                         WHEN 'close' THEN close WHEN 'volume' THEN volume
                         WHEN 'predicted price' THEN predicted_price END AS value
    FROM asked, finite_store
    WHERE request = 'show everything' OR (k != '' AND value IS NOT NULL) OR (s != '' AND s = lower(symbol))
)
SELECT request,
       row_number() OVER (PARTITION BY request ORDER BY if(k != '', value, 0) DESC, pred_id) AS position,
       pred_id, symbol, ts_text, open, high, low, close, volume, predicted_price,
       if(s != '', predicted_price - value, NULL) AS gap
FROM listed
QUALIFY k = '' OR position <= try_cast(k AS DOUBLE)

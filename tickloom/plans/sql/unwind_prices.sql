-- uses: timed_store
SELECT *
FROM (
    SELECT pred_id,
           unnest(['open', 'high', 'low', 'close']) AS field,
           unnest([0, 1, 2, 3]) AS field_index,
           symbol, ts,
           unnest([open, high, low, close]) AS price
    FROM timed_store
)
WHERE isfinite(price)

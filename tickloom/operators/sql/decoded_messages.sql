WITH texts AS (
    SELECT *, try(decode(payload)) AS text FROM bar_messages
), objects AS (
    SELECT *, CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text END AS doc
    FROM texts
)
SELECT msg_id, coalesce(symbol, 'ZQX1') AS symbol, received_at, payload,
       doc IS NOT NULL AS is_object,
       (doc ->> 'timestamp') AS ts_text,
       CASE WHEN regexp_full_match(ts_text, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d[+-]\d\d:[0-5]\d')
            THEN try_strptime(ts_text, '%Y-%m-%d %H:%M:%S%z') END AS ts,
       try_cast((doc -> 'open')::VARCHAR AS FLOAT)::DOUBLE AS open,
       try_cast((doc -> 'high')::VARCHAR AS FLOAT)::DOUBLE AS high,
       try_cast((doc -> 'low')::VARCHAR AS FLOAT)::DOUBLE AS low,
       try_cast((doc -> 'close')::VARCHAR AS FLOAT)::DOUBLE AS close,
       CASE WHEN json_type(doc, '$.volume') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(doc ->> 'volume' AS INTEGER)::BIGINT END AS volume
FROM objects

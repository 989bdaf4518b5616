SELECT regexp_extract(quoted, '\$([\w.]+)', 1) AS field,
       count(*) AS n_uses,
       count(DISTINCT entry_id) AS n_replies,
       min(entry_id) AS first_entry_id,
       field IN (
           '_id', 'symbol', 'timestamp', 'open', 'high', 'low', 'close', 'volume', 'predicted_price'
       ) AS is_known
FROM (
    SELECT *, unnest(regexp_extract_all(content, '[''"]\$[\w.]+[''"]([[:space:]]*:)?')) AS quoted
    FROM chat_log
    WHERE role = 'llm'
)
WHERE NOT ends_with(quoted, ':')
GROUP BY field

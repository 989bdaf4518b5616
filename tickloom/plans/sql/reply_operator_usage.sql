SELECT operator,
       count(*) AS n_uses,
       count(DISTINCT entry_id) AS n_replies,
       count(DISTINCT session_id) AS n_sessions,
       operator IN ('$out', '$merge') AS writes
FROM (
    SELECT *,
           unnest(regexp_extract_all(content, '[''"](\$[A-Za-z]+)[''"][[:space:]]*:', 1)) AS operator
    FROM chat_log
    WHERE role = 'llm'
)
GROUP BY operator

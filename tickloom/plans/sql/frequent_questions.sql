WITH asked AS (
    SELECT entry_id, session_id,
           translate(
               trim(regexp_replace(content, '[ \t\r\n]+', ' ', 'g'), ' '),
               'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
           ) AS question
    FROM chat_log
    WHERE role = 'user'
)
SELECT question,
       (row_number() OVER (ORDER BY count(*) DESC, min(entry_id)))::INTEGER AS position,
       count(*) AS n_asked,
       count(DISTINCT session_id) AS n_sessions,
       min(entry_id) AS first_entry_id
FROM asked
WHERE question NOT IN ('', 'exit', 'quit')
GROUP BY question
QUALIFY position <= 50

WITH questions AS (
    SELECT *, row_number() OVER in_order AS turn, lead(entry_id) OVER in_order AS next_question
    FROM chat_log
    WHERE role = 'user'
    WINDOW in_order AS (PARTITION BY session_id ORDER BY entry_id)
)
SELECT q.entry_id, q.session_id, q.turn::INTEGER AS turn,
       count(r.entry_id)::INTEGER AS n_responses,
       min(r.entry_id) AS response_id,
       CASE arg_min(r.role, r.entry_id) WHEN 'llm' THEN 'replied' WHEN 'error' THEN 'failed'
            ELSE 'unanswered' END AS outcome,
       floor(arg_min(epoch_us(r.logged_at) - epoch_us(q.logged_at), r.entry_id) / 1e6)::BIGINT
           AS wait_seconds
FROM questions q
LEFT JOIN (SELECT * FROM chat_log WHERE role IN ('llm', 'error')) r
       ON r.session_id = q.session_id
      AND r.entry_id > q.entry_id
      AND (q.next_question IS NULL OR r.entry_id < q.next_question)
GROUP BY 1, 2, 3

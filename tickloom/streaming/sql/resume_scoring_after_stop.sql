-- uses: checked_messages, scored_messages
SELECT c.symbol,
       count(s.msg_id) AS n_stored,
       count(c.reason) AS n_rejected,
       count(s.predicted_price) AS n_scored,
       max(s.msg_id) AS last_msg_id,
       avg(s.predicted_price) AS mean_predicted
FROM checked_messages c LEFT JOIN scored_messages s ON s.msg_id = c.msg_id
GROUP BY c.symbol

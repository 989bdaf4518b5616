-- uses: scored_messages
SELECT * FROM scored_messages QUALIFY msg_id = max(msg_id) OVER (PARTITION BY symbol, ts)

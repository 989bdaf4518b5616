-- uses: scored_messages
SELECT min(msg_id) AS msg_id, symbol, ts, open, high, low, close, volume
FROM scored_messages
GROUP BY ALL

-- uses: scored_messages
SELECT * EXCLUDE (received_at) FROM scored_messages

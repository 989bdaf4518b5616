-- uses: checked_messages
SELECT msg_id, symbol, received_at, reason, coalesce(octet_length(payload), 0)::INTEGER AS n_bytes
FROM checked_messages
WHERE reason IS NOT NULL

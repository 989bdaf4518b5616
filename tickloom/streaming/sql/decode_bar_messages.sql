-- uses: decoded_messages
SELECT msg_id, symbol, is_object, ts, open, high, low, close, volume FROM decoded_messages

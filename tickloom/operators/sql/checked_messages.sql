-- uses: decoded_messages
SELECT *,
       CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty'
            WHEN NOT is_object THEN 'not_object'
            WHEN ts IS NULL THEN 'bad_timestamp'
            WHEN (isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close))
                 IS NOT TRUE THEN 'bad_price'
            WHEN volume IS NULL THEN 'bad_volume' END AS reason
FROM decoded_messages

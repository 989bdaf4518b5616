-- uses: scored_messages
SELECT rule_id, symbol, threshold, msg_id, ts, close
FROM alert_rules JOIN scored_messages USING (symbol)
WHERE isfinite(threshold)
  AND ts >= valid_from
  AND (valid_to IS NULL OR ts < valid_to)
  AND CASE lower(trim(side, ' '))
          WHEN 'above' THEN close >= threshold
          WHEN 'below' THEN close <= threshold END
QUALIFY msg_id = min(msg_id) OVER (PARTITION BY rule_id)

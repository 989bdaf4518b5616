WITH arrivals AS (
    SELECT coalesce(m.symbol, 'ZQX1') AS symbol, received_at, payload,
           received_at > INTERVAL 5 MINUTE + lag(received_at) OVER (
               PARTITION BY coalesce(m.symbol, 'ZQX1') ORDER BY received_at
           ) AS after_silence
    FROM bar_messages m
), numbered AS (
    SELECT *,
           count(*) FILTER (after_silence) OVER (PARTITION BY symbol ORDER BY received_at) AS stretch
    FROM arrivals
)
SELECT symbol,
       min(received_at) AS started_at,
       max(received_at) AS ended_at,
       count(*) AS n_messages,
       sum(coalesce(octet_length(payload), 0))::BIGINT AS n_bytes
FROM numbered
GROUP BY symbol, stretch

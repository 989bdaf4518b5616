SELECT symbol, count(*) AS est_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM ticks
GROUP BY symbol
QUALIFY 1000 * est_rows >= total_rows

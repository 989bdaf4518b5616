-- uses: stored_bars
SELECT *,
       (rank() OVER (PARTITION BY day ORDER BY growth DESC))::INTEGER AS growth_rank,
       (dense_rank() OVER (PARTITION BY day ORDER BY volume DESC))::INTEGER AS volume_rank
FROM (
    SELECT day, symbol,
           last(close ORDER BY ts) / first(open ORDER BY ts) AS growth,
           sum(coalesce(volume, 0))::BIGINT AS volume
    FROM stored_bars
    WHERE isfinite(open) AND isfinite(close) AND open > 0 AND close > 0
    GROUP BY day, symbol
)

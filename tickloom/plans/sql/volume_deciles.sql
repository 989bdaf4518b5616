-- uses: finite_store
SELECT decile,
       count(*) AS n_rows,
       min(volume) AS min_volume,
       max(volume) AS max_volume,
       avg(abs(predicted_price - close)) AS mean_abs_move
FROM (
    SELECT *, (1 + 10 * (rank() OVER (ORDER BY volume) - 1) // count(*) OVER ())::INTEGER AS decile
    FROM finite_store
    WHERE volume IS NOT NULL
)
GROUP BY decile

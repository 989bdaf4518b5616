-- uses: bar_outcomes
SELECT *, n_bars / sum(n_bars) OVER (PARTITION BY symbol) AS share
FROM (
    SELECT symbol,
           CASE WHEN isfinite(predicted_price)
                THEN ['down', 'flat', 'up'][2 + sign(predicted_price - close)]
                ELSE 'none' END AS predicted,
           ['down', 'flat', 'up'][2 + sign(actual - close)] AS actual,
           count(*) AS n_bars
    FROM bar_outcomes
    GROUP BY 1, 2, 3
)

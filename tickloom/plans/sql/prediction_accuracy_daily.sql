-- uses: bar_outcomes
SELECT symbol, day,
       count(*) AS n_judged,
       avg(predicted_price - actual) AS bias,
       avg(abs(predicted_price - actual)) AS mae,
       sqrt(avg(pow(predicted_price - actual, 2))) AS rmse,
       avg(abs(close - actual)) AS naive_mae,
       count(*) FILTER (abs(predicted_price - actual) < abs(close - actual)) AS n_better
FROM bar_outcomes
WHERE isfinite(predicted_price)
GROUP BY ALL

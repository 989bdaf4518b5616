-- uses: split_bars
SELECT model_id, symbol,
       count(*) AS n_test,
       sqrt(avg(miss * miss)) AS rmse,
       sqrt(avg(pow(close - target, 2))) AS naive_rmse,
       CASE WHEN count(DISTINCT target) > 1 THEN 1 - avg(miss * miss) / var_pop(target) END AS r2
FROM (
    SELECT *,
           intercept + w_open * open + w_high * high + w_low * low + w_close * close
               + w_volume * volume - target AS miss
    FROM split_bars JOIN saved_models USING (symbol)
    WHERE subset = 'test'
)
GROUP BY model_id, symbol

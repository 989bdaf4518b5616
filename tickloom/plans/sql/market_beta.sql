-- uses: final_bars
WITH gains AS (
    SELECT b.symbol,
           b.close / a.close - 1 AS gain,
           avg(b.close / a.close - 1) OVER (PARTITION BY b.ts) AS market
    FROM final_bars a JOIN final_bars b ON a.symbol = b.symbol AND b.ts = a.ts + INTERVAL 1 MINUTE
    WHERE a.close > 0 AND b.close > 0
)
SELECT symbol,
       count(*) AS n_returns,
       CASE WHEN count(DISTINCT market) > 1 THEN regr_slope(gain, market) END AS beta,
       CASE WHEN count(DISTINCT market) > 1 AND count(DISTINCT gain) > 1
            THEN corr(gain, market) END AS correlation
FROM gains
GROUP BY symbol
HAVING count(*) >= 30

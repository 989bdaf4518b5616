-- uses: final_bars, live_bars
WITH bars AS (
    SELECT symbol, false AS is_live,
           [try_cast(x AS FLOAT)::DOUBLE FOR x IN [open, high, low, close]] || [volume::DOUBLE] AS xs
    FROM final_bars
    UNION ALL
    SELECT symbol, true, [open, high, low, close, volume] FROM live_bars
), points AS (
    SELECT symbol, is_live, unnest(['open', 'high', 'low', 'close', 'volume']) AS feature, unnest(xs) AS x
    FROM bars
    WHERE len([x FOR x IN xs IF isfinite(x)]) = 5
), shares AS (
    SELECT *,
           count_if(is_live) OVER up_to / count_if(is_live) OVER whole
               - count_if(NOT is_live) OVER up_to / count_if(NOT is_live) OVER whole AS difference,
           x NOT BETWEEN min(x) FILTER (NOT is_live) OVER whole
                     AND max(x) FILTER (NOT is_live) OVER whole AS outside
    FROM points
    WINDOW whole AS (PARTITION BY symbol, feature), up_to AS (PARTITION BY symbol, feature ORDER BY x)
)
SELECT symbol, feature, count(*) FILTER (NOT is_live) AS n_history, count(*) FILTER (is_live) AS n_live,
       max(abs(difference)) AS distance, count(*) FILTER (outside) AS n_outside
FROM shares
GROUP BY symbol, feature
HAVING n_history > 0 AND n_live > 0

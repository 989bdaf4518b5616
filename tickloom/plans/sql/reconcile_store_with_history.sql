-- uses: stored_bars, dated_history
WITH sides AS (
    SELECT 'store' AS side, symbol, ts, day, [open, high, low, close] AS prices, volume
    FROM stored_bars
    UNION ALL
    SELECT 'history', symbol, ts, day, [open, high, low, close], volume
    FROM dated_history
    QUALIFY bar_id = max(bar_id) OVER (PARTITION BY symbol, ts)
), bars AS (
    SELECT symbol, day, list(side ORDER BY side) AS seen_in,
           count(DISTINCT [if(isfinite(p), p::FLOAT, NULL) FOR p IN prices]) AS n_prices,
           count(DISTINCT [volume]) AS n_volumes
    FROM sides
    GROUP BY symbol, day, ts
)
SELECT symbol, day,
       count(*) FILTER (seen_in = ['store']) AS n_store_only,
       count(*) FILTER (seen_in = ['history']) AS n_history_only,
       count(*) FILTER (len(seen_in) = 2) AS n_matched,
       count(*) FILTER (n_prices = 2) AS n_price_differs,
       count(*) FILTER (n_volumes = 2) AS n_volume_differs
FROM bars
GROUP BY ALL

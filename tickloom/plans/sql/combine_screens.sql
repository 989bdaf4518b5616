-- uses: clean_store
WITH rising AS (
    SELECT symbol, ts FROM clean_store WHERE predicted_price > close
), busy AS (
    SELECT symbol, ts FROM clean_store WHERE volume >= 10000
)
SELECT combination, symbol, ts, count(*) AS n_copies
FROM (
    SELECT 'either' AS combination, * FROM (FROM rising UNION ALL FROM busy)
    UNION ALL
    SELECT 'both', * FROM (FROM rising INTERSECT ALL FROM busy)
    UNION ALL
    SELECT 'rising_only', * FROM (FROM rising EXCEPT ALL FROM busy)
)
GROUP BY ALL

-- uses: timed_store
WITH expected AS (
    SELECT symbol, ts, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS place
    FROM (SELECT DISTINCT symbol, ts FROM bar_history)
    WHERE ts <= (SELECT max(ts) FROM timed_store)
), missed AS (
    SELECT *, place - row_number() OVER (PARTITION BY symbol ORDER BY ts) AS run
    FROM expected ANTI JOIN timed_store USING (symbol, ts)
)
SELECT symbol, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_missed
FROM missed
GROUP BY symbol, run

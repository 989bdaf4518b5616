-- uses: timed_store
SELECT symbol,
       max(ts) AS newest_ts,
       (epoch((SELECT max(ts) FROM timed_store)) - epoch(max(ts)))::BIGINT AS behind_seconds,
       count(*) AS n_rows,
       count(*) FILTER (ts < newest_before) AS n_out_of_order
FROM (
    SELECT *,
           max(ts) OVER (
               PARTITION BY symbol ORDER BY pred_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS newest_before
    FROM timed_store
)
GROUP BY symbol

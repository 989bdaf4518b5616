SELECT *,
       (ts AT TIME ZONE 'UTC')::DATE AS day,
       coalesce(isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close), false)
           AND volume IS NOT NULL AS complete
FROM bar_history

-- uses: stored_bars
SELECT *, lead(close) OVER (PARTITION BY symbol ORDER BY ts) AS actual
FROM stored_bars
WHERE isfinite(close)
QUALIFY actual IS NOT NULL

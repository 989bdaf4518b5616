-- uses: final_bars
SELECT symbol, ts, close, middle_band,
       middle_band + 2 * deviation AS upper_band,
       middle_band - 2 * deviation AS lower_band
FROM (
    SELECT *,
           CASE WHEN count(*) OVER recent = 20 THEN avg(close) OVER recent END AS middle_band,
           stddev_pop(close) OVER recent AS deviation
    FROM final_bars
    WINDOW recent AS (PARTITION BY symbol ORDER BY ts ROWS 19 PRECEDING)
)

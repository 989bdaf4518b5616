-- uses: finite_store
SELECT count(*) AS n_rows,
       count(DISTINCT symbol) AS n_symbols,
       count(close) AS n_closes,
       min(close) AS min_close,
       max(close) AS max_close,
       avg(close) AS mean_close,
       stddev_pop(close) AS sd_population,
       stddev_samp(close) AS sd_sample,
       quantile_cont(close, 0.5) AS median_close,
       quantile_cont(close, 0.95) AS p95_close
FROM finite_store

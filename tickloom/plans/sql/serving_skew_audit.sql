-- uses: dated_history, current_models
WITH shifts AS (
    SELECT symbol, model_id, close,
           volume BETWEEN -2147483648 AND 2147483647 AS fits,
           abs(
               (w_open * open::FLOAT + w_high * high::FLOAT + w_low * low::FLOAT
                   + w_close * close::FLOAT)
               - (w_open * open + w_high * high + w_low * low + w_close * close)
           ) AS shift
    FROM dated_history JOIN current_models USING (symbol)
    WHERE complete
)
SELECT symbol, model_id,
       count(*) FILTER (fits) AS n_scored,
       count(*) FILTER (NOT fits) AS n_rejected,
       avg(shift) FILTER (fits) AS mean_shift,
       max(shift) FILTER (fits) AS max_shift,
       max(10000 * shift / abs(close)) FILTER (fits AND close != 0) AS max_shift_bp
FROM shifts
GROUP BY ALL

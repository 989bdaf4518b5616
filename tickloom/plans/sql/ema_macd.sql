-- uses: final_bars
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT symbol, ts, close, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS place
    FROM final_bars
), averages AS (
    SELECT symbol, ts, place, close AS ema_12, close AS ema_26, 0::DOUBLE AS signal
    FROM numbered
    WHERE place = 1
    UNION ALL
    SELECT n.symbol, n.ts, n.place,
           ema_12 + 2 / 13 * (close - ema_12) AS fast,
           ema_26 + 2 / 27 * (close - ema_26) AS slow,
           signal + 2 / 10 * (fast - slow - signal)
    FROM averages a JOIN numbered n ON n.symbol = a.symbol AND n.place = a.place + 1
)
SELECT symbol, ts, ema_12, ema_26, ema_12 - ema_26 AS macd, signal FROM averages

-- uses: counted_ticks, current_models
WITH candles AS (
    SELECT symbol, to_timestamp(floor(epoch(t.ts) / 3600) * 3600) AS ts,
           first(price ORDER BY t.ts, tick_id) AS open,
           max(price) AS high,
           min(price) AS low,
           last(price ORDER BY t.ts, tick_id) AS close,
           sum(size)::BIGINT AS volume
    FROM counted_ticks t
    GROUP BY 1, 2
)
SELECT candles.*,
       intercept + w_open * open + w_high * high + w_low * low + w_close * close
           + w_volume * volume AS predicted_price
FROM candles LEFT JOIN current_models USING (symbol)
QUALIFY ts >= max(ts) OVER (PARTITION BY symbol) - INTERVAL 1440 MINUTE

-- uses: current_models
WITH narrowed AS (
    SELECT poll_id, symbol, date_trunc('second', ts) AS ts,
           try_cast(COLUMNS('^(open|high|low|close)$') AS FLOAT)::DOUBLE,
           try_cast(volume AS INTEGER) AS volume
    FROM (SELECT poll_id, symbol, unnest(bars[-1]) FROM vendor_polls WHERE symbol = 'ZQX1')
), shown AS (
    SELECT *, intercept + w_open * open + w_high * high + w_low * low + w_close * close
                  + w_volume * volume AS predicted_price
    FROM narrowed LEFT JOIN current_models USING (symbol)
    WHERE isfinite(open + high + low + close + volume)
    QUALIFY ts >= max(ts) OVER () - INTERVAL 5 MINUTE
)
SELECT poll_id, symbol, ts, row_number() OVER (ORDER BY ts, poll_id) AS position,
       open, high, low, close, predicted_price,
       first(close) OVER newest_first AS latest_close,
       first(predicted_price) OVER newest_first AS latest_predicted
FROM shown
WINDOW newest_first AS (ORDER BY ts DESC, poll_id DESC)

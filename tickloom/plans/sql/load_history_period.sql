-- uses: dated_history
SELECT bar_id, symbol, ts,
       (dense_rank() OVER (PARTITION BY symbol ORDER BY day DESC))::INTEGER AS days_back,
       open, high, low, close, volume
FROM dated_history
QUALIFY days_back <= 6

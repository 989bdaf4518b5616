-- uses: dated_history
SELECT * FROM dated_history QUALIFY bar_id = max(bar_id) OVER (PARTITION BY symbol, ts) AND complete

-- uses: split_bars
SELECT bar_id, symbol, ts, target, position, subset FROM split_bars

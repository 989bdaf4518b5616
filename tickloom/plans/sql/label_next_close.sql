-- uses: labelled_bars
SELECT bar_id, symbol, ts, [open, high, low, close, volume::DOUBLE] AS features, target, target_ts
FROM labelled_bars

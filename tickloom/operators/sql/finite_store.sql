-- uses: parsed_store
SELECT * REPLACE (
    if(isfinite(open), open, NULL) AS open,
    if(isfinite(high), high, NULL) AS high,
    if(isfinite(low), low, NULL) AS low,
    if(isfinite(close), close, NULL) AS close,
    if(isfinite(predicted_price), predicted_price, NULL) AS predicted_price
)
FROM parsed_store

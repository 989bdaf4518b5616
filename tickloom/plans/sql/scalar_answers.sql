-- uses: clean_store
WITH today AS (
    SELECT *
    FROM clean_store
    WHERE day = (SELECT max(day) FROM clean_store)
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, pred_id DESC) = 1
), asked AS (
    SELECT symbol, pred_id,
           unnest(['volume', 'predicted_price']) AS question,
           unnest([volume::DOUBLE, predicted_price]) AS answer
    FROM (SELECT DISTINCT symbol FROM clean_store) LEFT JOIN today USING (symbol)
)
SELECT symbol, question,
       CASE WHEN pred_id IS NULL THEN 'no_results'
            WHEN answer IS NULL THEN 'no_answer'
            ELSE 'answered' END AS status,
       answer
FROM asked

WITH live AS (
    SELECT coalesce(symbol, 'ZQX1') AS symbol FROM bar_messages
), flags AS (
    SELECT symbol,
           symbol IN (SELECT symbol FROM live) AS in_messages,
           symbol IN (SELECT symbol FROM predictions) AS in_store,
           symbol IN (SELECT symbol FROM bar_history) AS in_history,
           symbol IN (SELECT symbol FROM saved_models) AS has_model
    FROM (
        SELECT symbol FROM live
        UNION SELECT symbol FROM predictions
        UNION SELECT symbol FROM bar_history
        UNION SELECT symbol FROM saved_models
    )
)
SELECT *,
       CASE WHEN in_messages AND has_model THEN 'ready'
            WHEN in_messages AND in_history THEN 'trainable'
            WHEN in_messages THEN 'unknown'
            ELSE 'idle' END AS status
FROM flags

-- uses: finite_store
WITH named AS (
    SELECT *, [
        {'name': 'open', 'price': open}, {'name': 'high', 'price': high},
        {'name': 'low', 'price': low}, {'name': 'close', 'price': close}
    ] AS every_price
    FROM finite_store
)
SELECT pred_id, symbol,
       [p FOR p IN every_price IF p.price IS NOT NULL] AS prices,
       list_avg([open, high, low, close]) AS mean_price,
       CASE WHEN predicted_price IS NOT NULL
            THEN [p.name FOR p IN every_price IF p.price < predicted_price] END AS below_prediction
FROM named

-- One row per user with a product -> quantity sum map.
SELECT user_id, map(list(product_id), list(quantity)) AS cells FROM (
  SELECT user_id, product_id, CAST(COALESCE(sum(quantity), 0) AS BIGINT) AS quantity
  FROM purchase_docs WHERE user_id IS NOT NULL AND product_id IS NOT NULL
  GROUP BY user_id, product_id) GROUP BY user_id

-- The 100 users with the highest exact total, ties by smaller user_id.
WITH s AS (
  SELECT l.user_id, COALESCE(SUM(CAST(l.quantity AS DECIMAL(38,2)) * p.price), 0) AS total
  FROM purchase_docs l
  JOIN user_docs u ON l.user_id = u.user_id
  JOIN product_docs p ON l.product_id IS NOT DISTINCT FROM p.product_id
  GROUP BY l.user_id)
SELECT CAST(rank AS INTEGER) AS rank, user_id, CAST(total AS DOUBLE) AS total_purchase_value
FROM (SELECT *, row_number() OVER (ORDER BY total DESC, user_id) AS rank FROM s)
WHERE rank <= 100

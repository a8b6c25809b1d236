-- Exact decimal total per user over the bag join of lines, users and products.
SELECT l.user_id,
       CAST(COALESCE(SUM(CAST(l.quantity AS DECIMAL(38,2)) * p.price), 0) AS DOUBLE) AS total_purchase_value
FROM purchase_docs l
JOIN user_docs u ON l.user_id = u.user_id
JOIN product_docs p ON l.product_id IS NOT DISTINCT FROM p.product_id
GROUP BY l.user_id

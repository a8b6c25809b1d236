-- Exact decimal total per (user, product name as stored) over the bag join.
SELECT l.user_id, p.product_name,
       CAST(COALESCE(SUM(CAST(l.quantity AS DECIMAL(38,2)) * p.price), 0) AS DOUBLE) AS total_purchase_value
FROM purchase_docs l
JOIN user_docs u ON l.user_id = u.user_id
JOIN product_docs p ON l.product_id IS NOT DISTINCT FROM p.product_id
WHERE p.product_name IS NOT NULL
GROUP BY l.user_id, p.product_name

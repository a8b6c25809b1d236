-- Platinum customers against the latest document (greatest _id) per user and product.
WITH u AS (SELECT user_id, max(_id) AS _id FROM user_docs WHERE user_id IS NOT NULL GROUP BY user_id),
     p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY _id DESC) AS rn
                     FROM product_docs WHERE product_id IS NOT NULL) WHERE rn = 1)
SELECT l.user_id,
       CAST(COALESCE(SUM(CAST(l.quantity AS DECIMAL(38,2)) * p.price), 0) AS DOUBLE) AS total_purchase_value
FROM purchase_docs l JOIN u ON l.user_id = u.user_id JOIN p ON l.product_id = p.product_id
GROUP BY l.user_id
HAVING COALESCE(SUM(CAST(l.quantity AS DECIMAL(38,2)) * p.price), 0) >= 10000

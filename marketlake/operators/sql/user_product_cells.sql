-- Quantity sum per (user, product), both keys non-null; 0 when all quantities are null.
SELECT user_id, product_id, CAST(COALESCE(sum(quantity), 0) AS BIGINT) AS quantity
FROM purchase_docs WHERE user_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY user_id, product_id

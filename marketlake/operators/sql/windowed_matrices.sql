-- Both matrices in long form over the lines of 2024-03-15 11:00:00 to 12:00:00 UTC (both ends included).
WITH w AS (SELECT * FROM purchase_docs WHERE regexp_full_match(_id, '[0-9a-f]{24}') AND ('0x' || substr(_id, 1, 8))::BIGINT BETWEEN 1710500400 AND 1710504000)
SELECT 'basket' AS matrix, purchase_id AS row_key, product_id, count(quantity) AS value
FROM w WHERE purchase_id IS NOT NULL AND product_id IS NOT NULL GROUP BY purchase_id, product_id
UNION ALL
SELECT 'user_product', user_id, product_id, CAST(COALESCE(sum(quantity), 0) AS BIGINT)
FROM w WHERE user_id IS NOT NULL AND product_id IS NOT NULL GROUP BY user_id, product_id

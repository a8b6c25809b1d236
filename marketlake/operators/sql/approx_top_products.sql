-- The 20 products with the largest known quantity (exact).
SELECT product_id, CAST(COALESCE(sum(quantity), 0) AS BIGINT) AS quantity
FROM purchase_docs WHERE product_id IS NOT NULL
GROUP BY product_id ORDER BY quantity DESC, product_id LIMIT 20

-- Lines with a known quantity per (purchase, product), both keys non-null.
SELECT purchase_id, product_id, count(quantity) AS line_count
FROM purchase_docs WHERE purchase_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY purchase_id, product_id

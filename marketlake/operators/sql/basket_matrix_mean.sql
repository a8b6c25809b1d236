-- Mean known quantity per (purchase, product) over cells with a known quantity.
SELECT purchase_id, product_id, CAST(avg(quantity) AS DOUBLE) AS mean_quantity
FROM purchase_docs
WHERE purchase_id IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL
GROUP BY purchase_id, product_id

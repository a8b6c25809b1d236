-- Share of purchases containing each product.
WITH c AS (SELECT DISTINCT purchase_id, product_id FROM purchase_docs
           WHERE purchase_id IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL)
SELECT product_id, count(*) AS baskets,
       count(*) / (SELECT CAST(count(DISTINCT purchase_id) AS DOUBLE) FROM c) AS support
FROM c GROUP BY product_id

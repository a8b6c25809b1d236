-- Purchases containing each unordered pair of distinct products (cell above 0).
WITH c AS (SELECT DISTINCT purchase_id, product_id FROM purchase_docs
           WHERE purchase_id IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets
FROM c a JOIN c b ON a.purchase_id = b.purchase_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id

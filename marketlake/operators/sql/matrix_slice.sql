-- Dense purchase slice on the 30 products with the most lines (ties by smaller id).
WITH ids AS (SELECT product_id FROM purchase_docs WHERE product_id IS NOT NULL
             GROUP BY product_id ORDER BY count(*) DESC, product_id LIMIT 30),
     k AS (SELECT DISTINCT purchase_id FROM purchase_docs
           WHERE purchase_id IS NOT NULL AND product_id IN (SELECT product_id FROM ids)),
     c AS (SELECT purchase_id, product_id, count(quantity) AS cell FROM purchase_docs
           WHERE purchase_id IS NOT NULL AND product_id IN (SELECT product_id FROM ids)
           GROUP BY purchase_id, product_id)
SELECT k.purchase_id AS row_key, ids.product_id, CAST(COALESCE(c.cell, 0) AS BIGINT) AS cell
FROM k CROSS JOIN ids LEFT JOIN c ON c.purchase_id = k.purchase_id AND c.product_id = ids.product_id

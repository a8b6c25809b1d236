-- One row per purchase with a product -> line count map.
SELECT purchase_id, map(list(product_id), list(line_count)) AS cells FROM (
  SELECT purchase_id, product_id, count(quantity) AS line_count
  FROM purchase_docs WHERE purchase_id IS NOT NULL AND product_id IS NOT NULL
  GROUP BY purchase_id, product_id) GROUP BY purchase_id

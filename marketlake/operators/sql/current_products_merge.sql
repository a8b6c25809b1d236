-- Keyed table after merging all product documents: per product_id the greatest _id.
SELECT product_id, _id, product_name, price, category, description FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY _id DESC) AS rn
  FROM product_docs WHERE product_id IS NOT NULL) WHERE rn = 1

-- Purchase lines with at least one reason no spend result can use them.
WITH r AS (
  SELECT l._id, l.purchase_id, l.user_id, l.product_id,
    list_filter([
      CASE WHEN l.user_id IS NULL THEN 'null_user' END,
      CASE WHEN l.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM user_docs u WHERE u.user_id = l.user_id) THEN 'unknown_user' END,
      CASE WHEN l.product_id IS NULL AND NOT EXISTS (SELECT 1 FROM product_docs p WHERE p.product_id IS NULL) THEN 'null_product' END,
      CASE WHEN l.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_docs p WHERE p.product_id = l.product_id) THEN 'unknown_product' END,
      CASE WHEN l.quantity IS NULL THEN 'null_quantity' END], lambda x: x IS NOT NULL) AS reasons
  FROM purchase_docs l)
SELECT _id, purchase_id, user_id, product_id, list_sort(reasons) AS reasons FROM r WHERE len(reasons) > 0

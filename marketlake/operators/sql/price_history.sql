-- Rows whose price differs (null-aware) from the previous poll of the same product, in _id order.
SELECT product_id, _id, doc_time, price, previous_price FROM (
  SELECT product_id, _id, to_timestamp(('0x' || substr(_id, 1, 8))::BIGINT) AS doc_time, price,
         lag(price) OVER w AS previous_price, lag(_id) OVER w AS previous_id
  FROM product_docs WHERE product_id IS NOT NULL AND regexp_full_match(_id, '[0-9a-f]{24}')
  WINDOW w AS (PARTITION BY product_id ORDER BY _id))
WHERE previous_id IS NULL OR price IS DISTINCT FROM previous_price

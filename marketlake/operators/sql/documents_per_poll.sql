-- Documents per collection and epoch-aligned five-minute bucket of id time.
SELECT c AS collection,
       to_timestamp(s - s % 300) AS poll_start, count(*) AS documents FROM (
  SELECT c, ('0x' || substr(_id, 1, 8))::BIGINT AS s FROM (
    SELECT 'user' AS c, _id FROM user_docs UNION ALL
    SELECT 'product', _id FROM product_docs UNION ALL
    SELECT 'transaction', _id FROM purchase_docs) WHERE regexp_full_match(_id, '[0-9a-f]{24}'))
GROUP BY c, s - s % 300

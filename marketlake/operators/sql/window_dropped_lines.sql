-- Window lines whose user or product has documents but none in the window ending 2024-03-15 12:00:00 UTC.
WITH w AS (SELECT * FROM purchase_docs WHERE regexp_full_match(_id, '[0-9a-f]{24}') AND ('0x' || substr(_id, 1, 8))::BIGINT BETWEEN 1710500400 AND 1710504000 AND user_id IS NOT NULL AND product_id IS NOT NULL),
     u AS (SELECT user_id, max(CASE WHEN regexp_full_match(_id, '[0-9a-f]{24}') AND ('0x' || substr(_id, 1, 8))::BIGINT BETWEEN 1710500400 AND 1710504000 THEN 1 ELSE 0 END) AS inw FROM user_docs GROUP BY user_id),
     p AS (SELECT product_id, max(CASE WHEN regexp_full_match(_id, '[0-9a-f]{24}') AND ('0x' || substr(_id, 1, 8))::BIGINT BETWEEN 1710500400 AND 1710504000 THEN 1 ELSE 0 END) AS inw FROM product_docs GROUP BY product_id),
     j AS (SELECT w._id, w.user_id, w.product_id, u.inw = 0 AS um, p.inw = 0 AS pm
           FROM w LEFT JOIN u ON w.user_id = u.user_id LEFT JOIN p ON w.product_id = p.product_id)
SELECT _id, user_id, product_id,
       CASE WHEN um AND pm THEN 'both' WHEN um THEN 'user' WHEN pm THEN 'product' END AS missing
FROM j WHERE um OR pm

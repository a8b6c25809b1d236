-- Spend per user in the window ending 2024-03-15 12:00:00 UTC, with all entities or only lines windowed.
WITH u AS (SELECT * FROM user_docs WHERE regexp_full_match(_id, '[0-9a-f]{24}') AND ('0x' || substr(_id, 1, 8))::BIGINT BETWEEN 1710500400 AND 1710504000),
     p AS (SELECT * FROM product_docs WHERE regexp_full_match(_id, '[0-9a-f]{24}') AND ('0x' || substr(_id, 1, 8))::BIGINT BETWEEN 1710500400 AND 1710504000),
     l AS (SELECT * FROM purchase_docs WHERE regexp_full_match(_id, '[0-9a-f]{24}') AND ('0x' || substr(_id, 1, 8))::BIGINT BETWEEN 1710500400 AND 1710504000)
SELECT 'all' AS mode, l.user_id,
       CAST(COALESCE(SUM(CAST(l.quantity AS DECIMAL(38,2)) * p.price), 0) AS DOUBLE) AS total_purchase_value
FROM l JOIN u ON l.user_id = u.user_id JOIN p ON l.product_id IS NOT DISTINCT FROM p.product_id
GROUP BY l.user_id
UNION ALL
SELECT 'lines', l.user_id,
       CAST(COALESCE(SUM(CAST(l.quantity AS DECIMAL(38,2)) * p.price), 0) AS DOUBLE)
FROM l JOIN user_docs u ON l.user_id = u.user_id JOIN product_docs p ON l.product_id IS NOT DISTINCT FROM p.product_id
GROUP BY l.user_id

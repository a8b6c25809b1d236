-- Platinum customers of every whole-hour run from 2024-03-01 00:00 to 2024-03-31 00:00 UTC, each over its closed 60-minute window.
WITH ud AS (SELECT *, ('0x' || substr(_id, 1, 8))::BIGINT AS s FROM user_docs WHERE regexp_full_match(_id, '[0-9a-f]{24}')),
     pd AS (SELECT *, ('0x' || substr(_id, 1, 8))::BIGINT AS s FROM product_docs WHERE regexp_full_match(_id, '[0-9a-f]{24}')),
     ld AS (SELECT *, ('0x' || substr(_id, 1, 8))::BIGINT AS s FROM purchase_docs WHERE regexp_full_match(_id, '[0-9a-f]{24}')),
     u AS (SELECT ceil(s / 3600.0)::BIGINT * 3600 AS r, user_id FROM ud
           UNION ALL SELECT s + 3600, user_id FROM ud WHERE s % 3600 = 0),
     p AS (SELECT ceil(s / 3600.0)::BIGINT * 3600 AS r, product_id, price FROM pd
           UNION ALL SELECT s + 3600, product_id, price FROM pd WHERE s % 3600 = 0),
     l AS (SELECT ceil(s / 3600.0)::BIGINT * 3600 AS r, user_id, product_id, quantity FROM ld
           UNION ALL SELECT s + 3600, user_id, product_id, quantity FROM ld WHERE s % 3600 = 0)
SELECT to_timestamp(l.r) AS as_of, l.user_id,
       CAST(COALESCE(SUM(CAST(l.quantity AS DECIMAL(38,2)) * p.price), 0) AS DOUBLE) AS total_purchase_value
FROM l JOIN u ON l.r = u.r AND l.user_id = u.user_id
JOIN p ON l.r = p.r AND l.product_id IS NOT DISTINCT FROM p.product_id
WHERE l.r BETWEEN 1709251200 AND 1711843200
GROUP BY l.r, l.user_id
HAVING COALESCE(SUM(CAST(l.quantity AS DECIMAL(38,2)) * p.price), 0) >= 10000

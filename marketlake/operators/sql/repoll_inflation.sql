-- Per user with lines: line count, stored user documents, bag-join rows and their ratio.
WITH lc AS (SELECT user_id, count(*) AS line_count FROM purchase_docs WHERE user_id IS NOT NULL GROUP BY user_id),
     ud AS (SELECT user_id, count(*) AS user_docs FROM user_docs WHERE user_id IS NOT NULL GROUP BY user_id),
     jr AS (SELECT l.user_id, count(*) AS joined_rows
            FROM purchase_docs l JOIN user_docs u ON l.user_id = u.user_id
            JOIN product_docs p ON l.product_id IS NOT DISTINCT FROM p.product_id GROUP BY l.user_id)
SELECT lc.user_id, lc.line_count, COALESCE(ud.user_docs, 0) AS user_docs,
       COALESCE(jr.joined_rows, 0) AS joined_rows,
       CAST(COALESCE(jr.joined_rows, 0) AS DOUBLE) / lc.line_count AS inflation
FROM lc LEFT JOIN ud USING (user_id) LEFT JOIN jr USING (user_id)

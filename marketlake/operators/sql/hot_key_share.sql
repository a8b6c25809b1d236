-- The 10 buyers with most lines and their share of all lines.
SELECT user_id, count(*) AS lines,
       count(*) / (SELECT CAST(count(*) AS DOUBLE) FROM purchase_docs) AS share
FROM purchase_docs WHERE user_id IS NOT NULL
GROUP BY user_id ORDER BY lines DESC, user_id LIMIT 10

-- Line contents stored more than once (nulls equal to nulls).
SELECT purchase_id, user_id, product_id, quantity, count(*) AS copies, min(_id) AS first_id
FROM purchase_docs GROUP BY purchase_id, user_id, product_id, quantity HAVING count(*) > 1

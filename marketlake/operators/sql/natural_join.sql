SELECT _id, purchase_id, user_id, product_id, quantity, copies
FROM (SELECT *, count(*) OVER (PARTITION BY purchase_id, user_id, product_id, quantity) AS copies FROM purchase_docs)
WHERE copies > 1

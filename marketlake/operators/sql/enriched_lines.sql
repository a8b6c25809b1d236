-- Every (purchase line, user document, product document) combination with the
-- exact line value; null product_id matches null product_id.
SELECT l._id AS line_doc_id, u._id AS user_doc_id, p._id AS product_doc_id,
       l.purchase_id, l.user_id, l.product_id, l.quantity,
       replace(u.address, chr(10), ' ') AS address, p.product_name, p.price,
       CAST(CAST(l.quantity AS DECIMAL(38,2)) * p.price AS DECIMAL(38,2)) AS line_value
FROM purchase_docs l
JOIN user_docs u ON l.user_id = u.user_id
JOIN product_docs p ON l.product_id IS NOT DISTINCT FROM p.product_id

-- The 60-minute window ending 2024-03-15 12:00:00 UTC, its id range and its purchase documents.
SELECT TIMESTAMP '2024-03-15 11:00:00' AS lo, TIMESTAMP '2024-03-15 12:00:00' AS hi,
       '65f42a300000000000000000' AS lo_id, '65f43840ffffffffffffffff' AS hi_id,
       (SELECT count(*) FROM purchase_docs WHERE regexp_full_match(_id, '[0-9a-f]{24}')
          AND _id BETWEEN '65f42a300000000000000000' AND '65f43840ffffffffffffffff') AS documents

-- Each user document appended twice: two copies per source document, address cleaned.
SELECT _id AS source_id, CAST(2 AS BIGINT) AS copies, user_id, replace(address, chr(10), ' ') AS address FROM user_docs

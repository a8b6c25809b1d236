-- Purchase documents with id time in [2024-03-15 06:00:00, 12:00:00] UTC.
SELECT * FROM purchase_docs WHERE regexp_full_match(_id, '[0-9a-f]{24}') AND ('0x' || substr(_id, 1, 8))::BIGINT BETWEEN 1710482400 AND 1710504000

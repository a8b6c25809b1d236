-- Keyed table after merging all user documents: per user_id the greatest _id, address cleaned.
SELECT user_id, _id, replace(address, chr(10), ' ') AS address, email, signed_up_at, tier FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY _id DESC) AS rn
  FROM user_docs WHERE user_id IS NOT NULL) WHERE rn = 1

-- User documents with each line feed of the address replaced by one space.
SELECT _id, user_id, replace(address, chr(10), ' ') AS address, email, signed_up_at, tier FROM user_docs

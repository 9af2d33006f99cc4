-- Customers as 'first last (email)', numbered by first name (nulls first, binary order), then user ID.
SELECT user_id,
       coalesce(first_name, '') || ' ' || coalesce(last_name, '') || ' (' || coalesce(email, '') || ')' AS label,
       CAST(row_number() OVER (ORDER BY first_name IS NOT NULL, encode(first_name), user_id) AS INTEGER) AS sort_pos
FROM shop_users
WHERE role = 'customer'

-- Order posts widened with the first (lowest meta_id) value of four meta keys.
WITH m AS (
  SELECT post_id,
         arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = '_customer_user') AS cu,
         arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = '_billing_first_name') AS fn,
         arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = '_billing_last_name') AS ln,
         arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = '_billing_email') AS em
  FROM postmeta
  WHERE meta_key IN ('_customer_user', '_billing_first_name', '_billing_last_name', '_billing_email')
  GROUP BY post_id
)
SELECT p.ID AS order_id,
       CASE WHEN starts_with(p.post_status, 'wc-') THEN substr(p.post_status, 4) ELSE p.post_status END AS status,
       p.post_date AS created,
       p.post_date_gmt AS created_gmt,
       CASE WHEN regexp_full_match(m.cu, '[+-]?[0-9]+') THEN TRY_CAST(m.cu AS BIGINT) END AS customer_id,
       m.fn AS first_name, m.ln AS last_name, m.em AS email
FROM posts p LEFT JOIN m ON m.post_id = p.ID
WHERE p.post_type = 'shop_order'

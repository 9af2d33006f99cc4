-- Update requests, and completion requests flagged exactly 'yes', for known orders.
WITH o AS (
  SELECT p.ID AS order_id,
         (SELECT arg_min_null(meta_value, meta_id) FROM postmeta m WHERE m.post_id = p.ID AND m.meta_key = '_billing_email') AS email,
         (SELECT arg_min_null(meta_value, meta_id) FROM postmeta m WHERE m.post_id = p.ID AND m.meta_key = '_billing_first_name') AS first_name
  FROM posts p WHERE p.post_type = 'shop_order'
)
SELECT r.request_id, r.order_id, r.kind, o.email AS recipient, coalesce(o.first_name, '') AS first_name
FROM notify_requests r JOIN o ON o.order_id = r.order_id
WHERE r.kind = 'update' OR (r.kind = 'complete' AND r.send_flag = 'yes')

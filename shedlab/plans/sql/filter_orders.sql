-- Orders of the default export filter: completed, processing and on-hold.
SELECT p.ID AS order_id,
       CASE WHEN starts_with(p.post_status, 'wc-') THEN substr(p.post_status, 4) ELSE p.post_status END AS status,
       p.post_date AS created,
       (SELECT CASE WHEN regexp_full_match(arg_min_null(m.meta_value, m.meta_id), '[+-]?[0-9]+')
                    THEN TRY_CAST(arg_min_null(m.meta_value, m.meta_id) AS BIGINT) END
        FROM postmeta m WHERE m.post_id = p.ID AND m.meta_key = '_customer_user') AS customer_id
FROM posts p
WHERE p.post_type = 'shop_order'
  AND p.post_status IN ('wc-completed', 'wc-processing', 'wc-on-hold', 'completed', 'processing', 'on-hold')

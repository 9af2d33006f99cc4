-- Line items of default-filtered orders that have an item of product 1020, 4403 or 5962.
WITH li AS (
  SELECT i.order_item_id AS item_id, i.order_id,
         (SELECT CASE WHEN regexp_full_match(arg_min_null(m.meta_value, m.meta_id), '[+-]?[0-9]+')
                      THEN TRY_CAST(arg_min_null(m.meta_value, m.meta_id) AS BIGINT) END
          FROM order_itemmeta m WHERE m.order_item_id = i.order_item_id AND m.meta_key = '_product_id') AS product_id
  FROM order_items i WHERE i.order_item_type = 'line_item'
), o AS (
  SELECT ID FROM posts
  WHERE post_type = 'shop_order' AND post_status IN ('wc-completed', 'wc-processing', 'wc-on-hold', 'completed', 'processing', 'on-hold')
)
SELECT li.order_id, li.item_id, li.product_id
FROM li JOIN o ON o.ID = li.order_id
WHERE li.order_id IN (SELECT order_id FROM li WHERE product_id IN (1020, 4403, 5962))

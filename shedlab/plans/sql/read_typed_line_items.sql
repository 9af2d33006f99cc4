-- Line items with the first product, panel and calculator values and the form-history flag.
WITH m AS (
  SELECT order_item_id,
         arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = '_product_id') AS product_raw,
         arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = 'snakes_panel') AS panel_raw,
         arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = 'ccb_calculator') AS calc_raw,
         bool_or(meta_key = '_gravity_forms_history') AS has_form_history
  FROM order_itemmeta
  WHERE meta_key IN ('_product_id', 'snakes_panel', 'ccb_calculator', '_gravity_forms_history')
  GROUP BY order_item_id
)
SELECT i.order_item_id AS item_id, i.order_id, i.order_item_name AS name,
       CASE WHEN regexp_full_match(m.product_raw, '[+-]?[0-9]+') THEN TRY_CAST(m.product_raw AS BIGINT) END AS product_id,
       m.panel_raw, m.calc_raw, coalesce(m.has_form_history, false) AS has_form_history
FROM order_items i LEFT JOIN m ON m.order_item_id = i.order_item_id
WHERE i.order_item_type = 'line_item'

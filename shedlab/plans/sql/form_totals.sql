-- Per line item with form history, the sum of every '($d.dd)' amount in its form rows.
WITH items AS (
  SELECT DISTINCT i.order_item_id AS item_id
  FROM order_items i JOIN order_itemmeta m ON m.order_item_id = i.order_item_id
  WHERE i.order_item_type = 'line_item' AND m.meta_key = '_gravity_forms_history'
), amounts AS (
  SELECT m.order_item_id AS item_id, unnest(regexp_extract_all(m.meta_value, '\(\$(\d+\.\d{2})\)', 1)) AS amount
  FROM order_itemmeta m
  WHERE m.meta_key IS NOT NULL AND NOT starts_with(m.meta_key, '_')
    AND NOT contains(m.meta_key, 'main_test_result') AND NOT contains(m.meta_key, 'sub_test_result')
)
SELECT items.item_id, CAST(coalesce(sum(CAST(a.amount AS DECIMAL(20, 2))), 0) AS DECIMAL(12, 2)) AS form_total
FROM items LEFT JOIN amounts a ON a.item_id = items.item_id
GROUP BY items.item_id

-- Item meta without stored results.
SELECT meta_id, order_item_id, meta_key, meta_value
FROM order_itemmeta
WHERE meta_key IS NULL
   OR (NOT contains(meta_key, 'main_test_result') AND NOT contains(meta_key, 'sub_test_result'))

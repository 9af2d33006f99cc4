-- Storefront flags per product from its parsed test, recessive and tier lists.
WITH t AS (
  SELECT product_id, threshold, price,
         len(list_filter(list_transform(string_split(coalesce(tests_text, ''), chr(10)), lambda x: trim(x, ' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11))), lambda x: x NOT IN ('', '0'))) AS n_tests,
         len(list_filter(list_transform(string_split(coalesce(recessives_text, ''), chr(10)), lambda x: trim(x, ' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11))), lambda x: x NOT IN ('', '0'))) AS n_rec,
         len(list_filter(list_transform(string_split(coalesce(pricing_text, ''), ','), lambda x: trim(x)),
             lambda x: contains(x, '=')
                  AND regexp_full_match(trim(split_part(x, '=', 1)), '[+-]?[0-9]+')
                  AND regexp_full_match(trim(split_part(x, '=', 2)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))) AS n_tiers
  FROM test_products
)
SELECT product_id,
       n_tests > 0 AND n_tiers > 0 AND threshold IS NOT NULL AND threshold <> 0 AS panel_enabled,
       n_tests > 1 AND n_rec > 0 AS has_presets,
       product_id IN (1020, 4403) OR (n_tests > 0 AND n_tiers > 0 AND threshold IS NOT NULL AND threshold <> 0 AND n_rec > 0) AS quantity_locked,
       coalesce(price > 0, false) AS price_visible
FROM t

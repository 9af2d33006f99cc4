-- Catalogue tests per product: lines trimmed, '' and '0' dropped, order kept.
WITH parts AS (
  SELECT product_id, unnest(string_split(coalesce(tests_text, ''), chr(10))) AS raw, generate_subscripts(string_split(coalesce(tests_text, ''), chr(10)), 1) AS k
  FROM test_products
), kept AS (
  SELECT product_id, k, trim(raw, ' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11)) AS value FROM parts
)
SELECT product_id, CAST(row_number() OVER (PARTITION BY product_id ORDER BY k) - 1 AS INTEGER) AS pos, value, value AS text
FROM kept WHERE value NOT IN ('', '0')

-- Stored results after the whole edit feed, applied in seq order per key.
WITH e AS (
  SELECT DISTINCT ON (seq) * FROM result_edits ORDER BY seq
), stored AS (
  SELECT order_item_id AS item_id,
         CASE WHEN regexp_full_match(meta_key, '_main_test_result_[0-9]+_0') THEN 'M' ELSE 'S' END AS kind,
         TRY_CAST(regexp_extract(meta_key, '^_(main|sub)_test_result_([0-9]+)_', 2) AS INTEGER) AS specimen_no,
         TRY_CAST(regexp_extract(meta_key, '_([0-9]+)$', 1) AS INTEGER) AS slot,
         arg_min(coalesce(meta_value, ''), meta_id) AS stored
  FROM order_itemmeta
  WHERE regexp_full_match(meta_key, '_main_test_result_[0-9]+_0') OR regexp_full_match(meta_key, '_sub_test_result_[0-9]+_[0-9]+')
  GROUP BY ALL
), s AS (
  SELECT e.*, CASE WHEN result <> '' THEN result WHEN item_id > 0 THEN '' END AS state FROM e
), c AS (
  SELECT s.*, last_value(state IGNORE NULLS) OVER (
           PARTITION BY item_id, kind, specimen_no, slot ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM s
), o AS (
  SELECT c.item_id, c.kind, c.specimen_no, c.slot, c.seq, c.result,
         CASE WHEN c.result <> '' AND coalesce(c.prev, st.stored, '') = c.result THEN 'unchanged'
              WHEN c.result <> '' THEN 'written'
              WHEN c.item_id <= 0 THEN 'invalid'
              WHEN coalesce(c.prev, st.stored, '') <> '' THEN 'deleted'
              ELSE 'nothing_to_delete' END AS outcome
  FROM c LEFT JOIN stored st USING (item_id, kind, specimen_no, slot)
), k AS (
  SELECT item_id, kind, specimen_no, slot,
         arg_max(outcome, seq) AS last_kind,
         arg_max(result, seq) AS last_value,
         max(seq) AS last_seq
  FROM o WHERE outcome IN ('written', 'deleted')
  GROUP BY ALL
)
SELECT item_id, kind, specimen_no, slot, last_value AS result, last_seq
FROM k WHERE last_kind = 'written'
UNION ALL
SELECT st.item_id, st.kind, st.specimen_no, st.slot, st.stored AS result, CAST(NULL AS BIGINT) AS last_seq
FROM stored st
WHERE st.stored <> '' AND NOT EXISTS (SELECT 1 FROM k WHERE k.item_id = st.item_id AND k.kind = st.kind
                                    AND k.specimen_no = st.specimen_no AND k.slot = st.slot)

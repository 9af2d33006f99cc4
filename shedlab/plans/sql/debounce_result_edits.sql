-- Bursts of edits per result key (each at most 300 ms after the previous), keeping the last edit.
WITH e AS (
  SELECT DISTINCT ON (seq) * FROM result_edits ORDER BY seq
), gaps AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 300 MILLISECOND THEN 1 ELSE 0 END AS start
  FROM e WINDOW w AS (PARTITION BY item_id, kind, specimen_no, slot ORDER BY ts, seq)
), bursts AS (
  SELECT *, sum(start) OVER (PARTITION BY item_id, kind, specimen_no, slot ORDER BY ts, seq) AS burst FROM gaps
)
SELECT item_id, kind, specimen_no, slot,
       arg_max(seq, (ts, seq)) AS seq, max(ts) AS ts, arg_max(result, (ts, seq)) AS result, count(*) AS edits
FROM bursts GROUP BY item_id, kind, specimen_no, slot, burst

-- uses: split_by_time, reached_leaves
WITH staged AS (
    SELECT model_name, tree_no AS round_no, return_next
           - sum(share) OVER (PARTITION BY model_name, instrument_id, month_start ORDER BY tree_no) AS miss
    FROM reached_leaves JOIN split_by_time USING (instrument_id, month_start)
    WHERE is_live AND model_name <> 'forest' AND split_name = 'val'
), losses AS (
    SELECT model_name, round_no, sqrt(avg(miss * miss ORDER BY miss)) AS val_loss FROM staged GROUP BY ALL
), tracked AS (
    SELECT l.*, first(e.round_no ORDER BY e.val_loss, e.round_no) AS best
    FROM losses l JOIN losses e ON e.model_name = l.model_name AND e.round_no <= l.round_no
    GROUP BY ALL
), stops AS (
    SELECT model_name, coalesce(min(round_no) FILTER (round_no = best + 50), max(round_no)) AS stop
    FROM tracked GROUP BY ALL
)
SELECT model_name, round_no, val_loss, round_no = max(best) OVER (PARTITION BY model_name) AS is_best
FROM tracked JOIN stops USING (model_name)
WHERE round_no <= stop

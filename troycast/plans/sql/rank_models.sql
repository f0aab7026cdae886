-- uses: scorecards
SELECT c.instrument_id, c.run_no, c.model_name, c.val_mae,
       row_number() OVER (PARTITION BY c.instrument_id, c.run_no ORDER BY c.val_mae, c.place)::INTEGER
           AS rank_no,
       (n.val_mae - c.val_mae) / nullif(n.val_mae, 0) * 100 AS improvement_pct,
       CASE WHEN improvement_pct > 0 THEN 'IMPROVES' WHEN improvement_pct <= 0 THEN 'WORSE' END AS verdict
FROM scorecards c
LEFT JOIN scorecards n
  ON n.instrument_id = c.instrument_id AND n.run_no = c.run_no AND n.model_name = 'naive'
WHERE c.place IS NOT NULL AND c.val_mae IS NOT NULL

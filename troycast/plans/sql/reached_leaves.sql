-- The leaf that each feature row reaches in each tree.
-- uses: build_feature_table, tree_leaves
WITH inputs AS (
    SELECT instrument_id, month_start,
           [*COLUMNS(* EXCLUDE (instrument_id, month_start, price_per_gram, return_next))] AS x
    FROM build_feature_table
)
SELECT instrument_id, month_start, release_no, is_live, model_name, tree_no, share
FROM inputs JOIN tree_leaves
  ON x[p1] > lo1 AND x[p1] <= hi1 AND x[p2] > lo2 AND x[p2] <= hi2 AND x[p3] > lo3 AND x[p3] <= hi3

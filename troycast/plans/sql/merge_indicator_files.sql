-- uses: dedup_indicator_observations, load_indicator_files
WITH winners AS (
    SELECT l.* FROM load_indicator_files l JOIN indicator_files f ON f.file_id = l.file_id
    WHERE obs_day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY l.market_id, l.series_name, obs_day
                               ORDER BY f.delivered_at DESC, f.file_id DESC, line_no) = 1
)
SELECT market_id, series_name, obs_day,
       if(w.file_id IS NULL, o.obs_value, w.obs_value) AS obs_value, w.file_id,
       CASE WHEN o.obs_id IS NULL THEN 'inserted'
            WHEN w.file_id IS NOT NULL AND w.obs_value IS DISTINCT FROM o.obs_value THEN 'updated'
            ELSE 'kept' END AS change_kind
FROM dedup_indicator_observations o FULL JOIN winners w USING (market_id, series_name, obs_day)

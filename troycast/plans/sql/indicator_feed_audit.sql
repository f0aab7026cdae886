-- uses: standardize_indicator_dates, dedup_indicator_observations
SELECT o.market_id, o.series_name, count(*) AS row_count,
       count(*) - count(s.obs_day) AS bad_dates, count(s.obs_day) - count(d.obs_id) AS repeats,
       count(d.obs_id) - count(d.obs_value) AS missing_values, count(d.obs_value) AS usable,
       min(d.obs_day) AS first_day, max(d.obs_day) AS last_day,
       min(d.obs_value) AS min_value, max(d.obs_value) AS max_value
FROM indicator_obs o
JOIN standardize_indicator_dates s ON s.obs_id = o.obs_id
LEFT JOIN dedup_indicator_observations d ON d.obs_id = o.obs_id
GROUP BY ALL

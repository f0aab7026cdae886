-- uses: indicator_date_readings
SELECT obs_id, obs_day, date_trunc('month', obs_day)::DATE AS month_start,
       year(obs_day)::INTEGER AS year_no, (month_start + INTERVAL 1 MONTH)::DATE AS next_month
FROM indicator_obs LEFT JOIN indicator_date_readings USING (observation_date)

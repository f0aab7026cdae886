-- uses: dedup_indicator_observations
SELECT market_id, series_name, date_trunc('month', obs_day)::DATE AS month_start, obs_day, obs_value
FROM dedup_indicator_observations
WHERE obs_value IS NOT NULL
QUALIFY obs_day = min(obs_day) OVER (PARTITION BY market_id, series_name, month_start)

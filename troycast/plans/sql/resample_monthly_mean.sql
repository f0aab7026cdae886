-- uses: dedup_indicator_observations
SELECT market_id, series_name, date_trunc('month', obs_day)::DATE AS month_start,
       avg(obs_value) AS mean_value, count(obs_value) AS value_count, min(obs_day) AS first_day
FROM dedup_indicator_observations
GROUP BY ALL

-- uses: dedup_indicator_observations
SELECT market_id, series_name, date_trunc('month', obs_day)::DATE AS month_start,
       if(frequency = 'monthly', avg(obs_value),
          first(obs_value ORDER BY obs_day) FILTER (obs_value IS NOT NULL)) AS monthly_value,
       count(*) AS day_count
FROM dedup_indicator_observations JOIN series_catalog USING (series_name)
GROUP BY market_id, series_name, month_start, frequency
HAVING frequency = 'monthly' OR count(obs_value) > 0

-- uses: standardize_indicator_dates
SELECT market_id, series_name, obs_day, obs_id, if(isnan(obs_value), NULL, obs_value) AS obs_value,
       count(*) OVER same_day AS copies
FROM indicator_obs JOIN standardize_indicator_dates USING (obs_id)
WHERE obs_day IS NOT NULL
WINDOW same_day AS (PARTITION BY market_id, series_name, obs_day)
QUALIFY obs_id = min(obs_id) OVER same_day

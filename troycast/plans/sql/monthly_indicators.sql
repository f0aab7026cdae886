-- uses: resample_monthly_mean, resample_first_valid
WITH months AS (
    SELECT market_id, series_name, month_start, mean_value AS observed
    FROM resample_monthly_mean JOIN series_catalog USING (series_name) WHERE frequency = 'monthly'
    UNION ALL
    SELECT market_id, series_name, month_start, obs_value
    FROM resample_first_valid JOIN series_catalog USING (series_name) WHERE frequency = 'daily'
)
SELECT market_id, series_name, month_start,
       coalesce(last_value(observed IGNORE NULLS) OVER earlier,
                last_value(observed IGNORE NULLS) OVER later) AS monthly_value,
       observed IS NULL AND monthly_value IS NOT NULL AS imputed
FROM months
WINDOW earlier AS (PARTITION BY market_id, series_name ORDER BY month_start),
       later AS (PARTITION BY market_id, series_name ORDER BY month_start DESC)

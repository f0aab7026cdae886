-- uses: panel, request_start_state, select_best_model, forecast_steps
WITH answers AS (
    SELECT instrument_id, target_month, val_rmse, prices[-1] AS anchor,
           anchor * exp(least(greatest(chosen, ln(0.95)), ln(1.10))) AS prediction
    FROM request_start_state
    JOIN select_best_model USING (instrument_id)
    JOIN forecast_steps USING (instrument_id, target_month, best_model)
    WHERE step_no = date_diff('month', feature_month, target_month) + 1
), truth AS (
    SELECT instrument_id, month_start AS target_month, price_per_gram AS actual
    FROM panel WHERE price_per_gram > 0
)
SELECT instrument_id, year(target_month)::INTEGER AS year_no,
       count(*) AS answered, count(actual) AS settled,
       avg(abs(prediction - actual)) AS mae, sqrt(avg(pow(prediction - actual, 2))) AS rmse,
       avg(abs(anchor - actual)) AS naive_mae,
       avg(least(greatest(100 * (1 - val_rmse / prediction), 0), 100))
           FILTER (actual IS NOT NULL AND val_rmse IS NOT NULL) AS stated_confidence,
       avg(least(greatest(100 * (1 - abs(prediction - actual) / prediction), 0), 100))
           FILTER (actual IS NOT NULL) AS earned_confidence
FROM answers LEFT JOIN truth USING (instrument_id, target_month)
GROUP BY ALL

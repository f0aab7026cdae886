-- uses: request_start_state, select_best_model, forecast_steps
SELECT request_id, best_model, step_no AS step_count, prices[-1] AS anchor_price, price AS prediction
FROM request_start_state
JOIN select_best_model USING (instrument_id)
JOIN forecast_steps USING (instrument_id, target_month, best_model)
WHERE step_no = date_diff('month', price_month, target_month)

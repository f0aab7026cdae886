-- uses: start_states, select_best_model, forecast_steps
SELECT instrument_id, step_no, (price_month + to_months(step_no))::DATE AS month_start,
       least(greatest(chosen, ln(0.95)), ln(1.10)) AS predicted_return,
       predicted_return <> chosen AS clipped, price
FROM start_states
JOIN select_best_model USING (instrument_id)
JOIN forecast_steps USING (instrument_id, target_month, best_model)
WHERE target_month = DATE '2050-12-01' AND month_start <= target_month

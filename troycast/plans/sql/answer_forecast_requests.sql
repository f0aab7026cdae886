-- Amounts go through text so that they round half up by their shortest decimal form.
-- uses: validate_forecast_requests, request_start_state, select_best_model, forecast_steps
-- uses: fx_rates_as_of
WITH priced AS (
    SELECT request_id, best_model, val_rmse,
           prices[-1] * exp(least(greatest(chosen, ln(0.95)), ln(1.10))) AS best_price,
           [(prices[-1] * exp(least(greatest(r, ln(0.95)), ln(1.10))))::VARCHAR::DECIMAL(18, 4)::DOUBLE
            FOR r IN predicted] AS shown
    FROM request_start_state
    JOIN select_best_model USING (instrument_id)
    JOIN forecast_steps USING (instrument_id, target_month, best_model)
    WHERE step_no = date_diff('month', feature_month, target_month) + 1
), answers AS (
    SELECT request_id, best_model, best_price::VARCHAR::DECIMAL(18, 4)::DOUBLE AS prediction,
           CASE WHEN val_rmse IS NOT NULL
                THEN round(least(greatest(100 * (1 - val_rmse / best_price), 0), 100), 2) END AS confidence,
           map(['boost_depthwise', 'boost_leafwise', 'forest', 'ensemble'], shown) AS all_predictions,
           map(['INR', 'AUD', 'CAD', 'JPY', 'CHF', 'GBP'],
               [rate::VARCHAR::DECIMAL(18, 4)::DOUBLE
                FOR rate IN [usd_inr, usd_aud, usd_cad, usd_jpy, usd_chf, usd_gbp]]) AS fx_rates
    FROM priced JOIN fx_rates_as_of USING (request_id)
)
SELECT request_id,
       CASE WHEN r.status <> 'ok' THEN r.status WHEN s.request_id IS NULL THEN 'no_history'
            WHEN a.request_id IS NULL THEN 'no_model' ELSE 'ok' END AS status,
       a.* EXCLUDE (request_id)
FROM validate_forecast_requests r
LEFT JOIN request_start_state s USING (request_id)
LEFT JOIN answers a USING (request_id)

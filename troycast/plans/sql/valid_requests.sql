-- uses: validate_forecast_requests
SELECT request_id, instrument_id, target_month FROM validate_forecast_requests WHERE status = 'ok'

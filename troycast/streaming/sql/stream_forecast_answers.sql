-- uses: answer_forecast_requests
SELECT request_id, status, best_model, prediction, confidence FROM answer_forecast_requests

-- uses: split_by_time, score_models
SELECT instrument_id, month_start, (month_start + INTERVAL 1 MONTH)::DATE AS target_month,
       price_per_gram * exp(return_next) AS actual,
       price_per_gram * exp(COLUMNS('^(boost_.*|forest|ensemble)$'))
FROM split_by_time JOIN score_models USING (instrument_id, month_start)
WHERE split_name = 'test'

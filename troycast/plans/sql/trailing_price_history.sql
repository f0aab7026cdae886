-- uses: valid_requests, price_histories
SELECT request_id, coalesce(prices, []) AS prices, price_month
FROM valid_requests LEFT JOIN price_histories USING (instrument_id, target_month)

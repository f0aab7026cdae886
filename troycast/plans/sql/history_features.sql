-- uses: trailing_price_history
SELECT request_id, len(prices)::INTEGER AS price_count,
       ln(prices[-1] / coalesce(prices[-2], prices[-1])) AS return_1m,
       ln(prices[-1] / coalesce(prices[-4], prices[-2], prices[-1])) AS return_3m,
       ln(prices[-1] / coalesce(prices[-7], prices[-4], prices[-2], prices[-1])) AS return_6m,
       ln(prices[-1] / coalesce(prices[-13], prices[-7], prices[-4], prices[-2], prices[-1]))
           AS return_12m,
       list_avg([prices[-k] FOR k IN [3, 2, 1]]) / prices[-1] AS ma3_ratio,
       coalesce(list_stddev_samp([ln(prices[-k] / prices[-k - 1]) FOR k IN [3, 2, 1]]), 0.02)
           AS volatility_3m
FROM trailing_price_history
WHERE len(prices) > 0

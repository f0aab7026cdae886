-- uses: panel, log_returns
SELECT instrument_id, month_start,
       avg(price_per_gram) FILTER (price_per_gram > 0) OVER span AS ma3,
       ma3 / if(price_per_gram > 0, price_per_gram, NULL) AS ma3_ratio,
       stddev_samp(return_1m) OVER span AS volatility_3m
FROM panel JOIN log_returns USING (instrument_id, month_start)
WINDOW span AS (PARTITION BY instrument_id ORDER BY month_start RANGE INTERVAL 2 MONTH PRECEDING)

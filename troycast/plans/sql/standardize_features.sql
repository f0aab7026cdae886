-- uses: split_by_time
WITH cells AS (
    UNPIVOT (SELECT * EXCLUDE (price_per_gram) FROM split_by_time)
    ON COLUMNS(* EXCLUDE (instrument_id, month_start, split_name, return_next))
    INTO NAME predictor VALUE x
), scaling AS (
    SELECT predictor, avg(x) AS mean, if(min(x) < max(x), stddev_pop(x), 1) AS scale
    FROM cells WHERE split_name = 'train' GROUP BY ALL
), scaled AS (
    SELECT cells.* REPLACE ((x - mean) / scale AS x) FROM cells JOIN scaling USING (predictor)
)
SELECT * EXCLUDE (return_next), return_next FROM (
    PIVOT scaled
    ON predictor IN ('return_1m', 'return_3m', 'return_6m', 'return_12m', 'ma3_ratio',
                     'volatility_3m', 'real_rate', 'real_rate_lag1', 'policy_rate_lag1',
                     'cpi_yoy_lag1', 'yield_spread')
    USING max(x)
)

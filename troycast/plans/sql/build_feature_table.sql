-- uses: panel, log_returns, rolling_price_statistics, macro_rate_features
SELECT * FROM (
    SELECT instrument_id, month_start, price_per_gram, return_1m, return_3m, return_6m, return_12m,
           ma3_ratio, volatility_3m, real_rate, real_rate_lag1, policy_rate_lag1, cpi_yoy_lag1,
           yield_spread, return_next
    FROM panel
    JOIN log_returns USING (instrument_id, month_start)
    JOIN rolling_price_statistics USING (instrument_id, month_start)
    JOIN macro_rate_features USING (instrument_id, month_start)
)
WHERE COLUMNS(*) IS NOT NULL

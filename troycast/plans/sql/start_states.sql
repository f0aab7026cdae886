-- uses: price_histories, build_feature_table, panel
SELECT h.instrument_id, h.target_month, f.month_start AS feature_month, h.price_month, h.prices,
       f.real_rate, f.real_rate_lag1, p.policy_rate AS policy_rate_lag1, f.cpi_yoy_lag1, f.yield_spread
FROM price_histories h
ASOF JOIN build_feature_table f ON f.instrument_id = h.instrument_id AND h.target_month > f.month_start
JOIN panel p ON p.instrument_id = f.instrument_id AND p.month_start = f.month_start

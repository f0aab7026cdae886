SELECT ['return_1m', 'return_3m', 'return_6m', 'return_12m', 'ma3_ratio', 'volatility_3m',
        'real_rate', 'real_rate_lag1', 'policy_rate_lag1', 'cpi_yoy_lag1', 'yield_spread'] AS names

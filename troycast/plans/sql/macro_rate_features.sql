-- uses: panel
WITH rates AS (
    SELECT p.instrument_id, p.month_start, p.policy_rate,
           (p.cpi / nullif(y.cpi, 0) - 1) * 100 AS cpi_yoy, p.policy_rate - cpi_yoy AS real_rate,
           p.yield_10y - p.policy_rate AS yield_spread
    FROM panel p
    LEFT JOIN panel y
      ON y.instrument_id = p.instrument_id AND y.month_start = p.month_start - INTERVAL 12 MONTH
)
SELECT r.instrument_id, r.month_start, r.cpi_yoy, r.real_rate, r.yield_spread,
       l.cpi_yoy AS cpi_yoy_lag1, l.real_rate AS real_rate_lag1, l.policy_rate AS policy_rate_lag1
FROM rates r
LEFT JOIN rates l
  ON l.instrument_id = r.instrument_id AND l.month_start = r.month_start - INTERVAL 1 MONTH

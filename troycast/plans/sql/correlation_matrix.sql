-- uses: panel, log_returns, macro_rate_features
WITH variables AS (
    SELECT instrument_id, month_start, log_price, cpi_yoy, real_rate, policy_rate
    FROM panel
    JOIN log_returns USING (instrument_id, month_start)
    JOIN macro_rate_features USING (instrument_id, month_start)
), cells AS (
    SELECT * FROM variables
    UNPIVOT INCLUDE NULLS (x FOR name IN (log_price, cpi_yoy, real_rate, policy_rate))
)
SELECT instrument_id, a.name AS column_a, b.name AS column_b, count(a.x + b.x) AS pair_count,
       CASE WHEN count(DISTINCT a.x) FILTER (b.x IS NOT NULL) > 1
             AND count(DISTINCT b.x) FILTER (a.x IS NOT NULL) > 1 THEN corr(a.x, b.x) END AS r
FROM cells a JOIN cells b USING (instrument_id, month_start)
GROUP BY ALL

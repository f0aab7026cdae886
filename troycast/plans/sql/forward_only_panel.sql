-- uses: monthly_prices_from_quotes, monthly_indicators, study_months
WITH prices AS (
    SELECT instrument_id, c.month_start, arg_max(price_per_gram, p.month_start) AS price_per_gram,
           date_diff('month', max(p.month_start), c.month_start)::INTEGER AS price_age
    FROM monthly_prices_from_quotes p JOIN study_months c ON p.month_start <= c.month_start
    WHERE price_per_gram IS NOT NULL AND NOT imputed
    GROUP BY instrument_id, c.month_start
), latest AS (
    SELECT market_id, series_name, c.month_start,
           arg_max(monthly_value, m.month_start) AS monthly_value
    FROM monthly_indicators m JOIN study_months c ON m.month_start <= c.month_start
    WHERE monthly_value IS NOT NULL AND NOT imputed
    GROUP BY ALL
)
SELECT p.instrument_id, p.month_start, p.price_per_gram, p.price_age,
       max(monthly_value) FILTER (series_name = 'cpi') AS cpi,
       max(monthly_value) FILTER (series_name = 'policy_rate') AS policy_rate,
       max(monthly_value) FILTER (series_name = 'usd_inr') AS usd_inr,
       max(monthly_value) FILTER (series_name = 'usd_aud') AS usd_aud,
       max(monthly_value) FILTER (series_name = 'usd_cad') AS usd_cad,
       max(monthly_value) FILTER (series_name = 'usd_jpy') AS usd_jpy,
       max(monthly_value) FILTER (series_name = 'usd_chf') AS usd_chf,
       max(monthly_value) FILTER (series_name = 'usd_gbp') AS usd_gbp,
       max(monthly_value) FILTER (series_name = 'yield_10y') AS yield_10y
FROM prices p
LEFT JOIN instruments i ON i.instrument_id = p.instrument_id
LEFT JOIN latest m ON m.market_id = i.market_id AND m.month_start = p.month_start
GROUP BY ALL

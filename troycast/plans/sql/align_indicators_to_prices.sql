-- uses: monthly_prices_from_quotes, monthly_indicators
SELECT p.instrument_id, p.month_start, i.market_id, p.price_per_gram,
       max(monthly_value) FILTER (series_name = 'cpi') AS cpi,
       max(monthly_value) FILTER (series_name = 'policy_rate') AS policy_rate,
       max(monthly_value) FILTER (series_name = 'usd_inr') AS usd_inr,
       max(monthly_value) FILTER (series_name = 'usd_aud') AS usd_aud,
       max(monthly_value) FILTER (series_name = 'usd_cad') AS usd_cad,
       max(monthly_value) FILTER (series_name = 'usd_jpy') AS usd_jpy,
       max(monthly_value) FILTER (series_name = 'usd_chf') AS usd_chf,
       max(monthly_value) FILTER (series_name = 'usd_gbp') AS usd_gbp,
       max(monthly_value) FILTER (series_name = 'yield_10y') AS yield_10y,
       (9 - count(monthly_value) FILTER (series_name <> 'price_per_gram'))::INTEGER
           AS missing_indicators
FROM monthly_prices_from_quotes p
LEFT JOIN instruments i ON i.instrument_id = p.instrument_id
LEFT JOIN monthly_indicators m ON m.market_id = i.market_id AND m.month_start = p.month_start
GROUP BY ALL

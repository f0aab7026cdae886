-- uses: monthly_prices_from_quotes, split_months
SELECT a.instrument_id, split_name, count(*) AS row_count,
       sqrt(avg((b.price_per_gram - a.price_per_gram) ^ 2)) AS rmse,
       avg(abs(b.price_per_gram - a.price_per_gram)) AS mae
FROM monthly_prices_from_quotes a
JOIN monthly_prices_from_quotes b
  ON b.instrument_id = a.instrument_id AND b.month_start = a.month_start + INTERVAL 1 MONTH
JOIN split_months s ON s.month_start = a.month_start
WHERE a.price_per_gram IS NOT NULL AND b.price_per_gram IS NOT NULL
GROUP BY ALL

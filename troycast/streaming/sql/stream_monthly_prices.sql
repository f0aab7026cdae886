-- uses: repair_quote_prices, quote_date_readings
SELECT r.instrument_id, date_trunc('month', strict_day)::DATE AS month_start, count(*) AS quote_count,
       count(ounce_price) AS priced_count, avg(ounce_price) / 31.1035 AS price_per_gram
FROM repair_quote_prices r JOIN price_quotes USING (quote_id) JOIN quote_date_readings USING (quote_date)
WHERE strict_day IS NOT NULL
GROUP BY ALL

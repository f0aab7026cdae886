-- uses: split_by_time
SELECT instrument_id, split_name, count(*) AS row_count,
       min(month_start) AS first_month, max(month_start) AS last_month,
       min(price_per_gram) AS min_price, max(price_per_gram) AS max_price
FROM split_by_time
GROUP BY ALL

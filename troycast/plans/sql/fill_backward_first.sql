-- uses: price_neighbours
SELECT instrument_id, month_start, coalesce(b_price, a_price) AS price_per_gram,
       coalesce(b_month, a_month) AS source_month
FROM price_neighbours

-- uses: price_neighbours
SELECT instrument_id, month_start,
       coalesce(price, a_price + (b_price - a_price) * (i - a_i) / (b_i - a_i), a_price, b_price)
           AS price_per_gram,
       price IS NULL AND price_per_gram IS NOT NULL AS imputed
FROM price_neighbours

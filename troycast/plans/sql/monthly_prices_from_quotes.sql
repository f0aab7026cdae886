-- uses: repair_quote_prices
WITH months AS (
    SELECT instrument_id, date_trunc('month', quote_day)::DATE AS month_start,
           count(*) AS quote_count,
           if(count(DISTINCT ounce_price) = 1, min(ounce_price), avg(ounce_price)) AS price
    FROM repair_quote_prices WHERE quote_day IS NOT NULL GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY instrument_id ORDER BY month_start) AS i FROM months
), known AS (
    SELECT * FROM numbered WHERE price IS NOT NULL
)
SELECT m.instrument_id, m.month_start, m.quote_count,
       coalesce(m.price, a.price + (b.price - a.price) * (m.i - a.i) / (b.i - a.i), a.price, b.price)
           / 31.1035 AS price_per_gram,
       m.price IS NULL AND price_per_gram IS NOT NULL AS imputed
FROM numbered m
ASOF LEFT JOIN known a ON m.instrument_id = a.instrument_id AND m.i > a.i
ASOF LEFT JOIN known b ON m.instrument_id = b.instrument_id AND m.i < b.i

-- Each panel row with the nearest known price at or before it (a) and at or after it (b).
-- uses: panel
WITH numbered AS (
    SELECT instrument_id, month_start, price_per_gram AS price,
           row_number() OVER (PARTITION BY instrument_id ORDER BY month_start) AS i
    FROM panel
), known AS (
    SELECT * FROM numbered WHERE price IS NOT NULL
)
SELECT m.*, a.price AS a_price, a.i AS a_i, a.month_start AS a_month,
       b.price AS b_price, b.i AS b_i, b.month_start AS b_month
FROM numbered m
ASOF LEFT JOIN known a ON m.instrument_id = a.instrument_id AND m.i >= a.i
ASOF LEFT JOIN known b ON m.instrument_id = b.instrument_id AND m.i <= b.i

-- uses: price_steps
SELECT instrument_id, month_start, 'extreme_drop' AS alert, change AS observed
FROM price_steps WHERE change < -50
UNION ALL
SELECT instrument_id, month_start, 'below_floor', price FROM price_steps WHERE price < 1
UNION ALL
SELECT instrument_id, month_start, 'repeated_month', count(*)
FROM stored_panels GROUP BY instrument_id, month_start HAVING count(*) > 1

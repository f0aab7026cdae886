-- Each panel price beside that of the previous calendar month.
-- uses: panel
SELECT p.instrument_id, p.month_start, p.price_per_gram AS price, l.price_per_gram AS previous,
       if(previous > 0, (price / previous - 1) * 100, NULL) AS change
FROM panel p
LEFT JOIN panel l
  ON l.instrument_id = p.instrument_id AND l.month_start = p.month_start - INTERVAL 1 MONTH

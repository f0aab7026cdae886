-- uses: panel
SELECT instrument_id,
       row_number() OVER (PARTITION BY instrument_id ORDER BY month_start)::INTEGER AS position_no,
       month_start, price_per_gram
FROM panel
QUALIFY position_no <= 6

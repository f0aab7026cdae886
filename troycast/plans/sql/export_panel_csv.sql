-- uses: panel
SELECT instrument_id, strftime(month_start, '%Y-%m') AS month_text,
       * EXCLUDE (instrument_id, month_start)
FROM panel

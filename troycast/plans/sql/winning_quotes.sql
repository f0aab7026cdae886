-- The repaired quotes that are left when the latest download of a day replaces all its other quotes.
-- uses: repaired_quotes
SELECT q.instrument_id, quote_day, ounce_price
FROM repaired_quotes q LEFT JOIN quote_files f ON f.file_id = q.file_id
WHERE quote_day IS NOT NULL
QUALIFY rank() OVER (PARTITION BY q.instrument_id, quote_day
                     ORDER BY f.delivered_at DESC NULLS LAST, f.file_id DESC) = 1

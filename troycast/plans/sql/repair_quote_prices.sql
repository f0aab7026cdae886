-- uses: repaired_quotes
SELECT * EXCLUDE (file_id) FROM repaired_quotes WHERE quote_id IS NOT NULL

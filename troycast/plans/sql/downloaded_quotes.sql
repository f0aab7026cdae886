-- The lines of price downloads with their day and their four prices as numbers.
-- uses: load_quote_files, quote_date_readings
WITH judged AS (
    SELECT *, 10 * count(*) FILTER (strict_day IS NULL) OVER w > count(*) OVER w AS recovered,
           [trim(translate(t, ',"', ''), E' \t\r\n')
            FOR t IN [price, open_price, high_price, low_price]] AS trimmed
    FROM load_quote_files LEFT JOIN quote_date_readings USING (quote_date)
    WINDOW w AS (PARTITION BY file_id)
)
SELECT file_id, instrument_id, if(recovered, loose_day, strict_day) AS quote_day, [
    CASE WHEN regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
          AND isfinite(TRY_CAST(t AS DOUBLE)) THEN TRY_CAST(t AS DOUBLE) END
    FOR t IN trimmed] AS numbers
FROM judged

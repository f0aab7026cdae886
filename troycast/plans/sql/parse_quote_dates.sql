-- uses: quote_date_readings
WITH judged AS (
    SELECT *, 10 * count(*) FILTER (strict_day IS NULL) OVER w > count(*) OVER w AS recovered
    FROM price_quotes LEFT JOIN quote_date_readings USING (quote_date)
    WINDOW w AS (PARTITION BY instrument_id)
)
SELECT quote_id, instrument_id, if(recovered, loose_day, strict_day) AS quote_day, recovered
FROM judged

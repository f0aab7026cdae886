-- Quotes of the feed (with a quote_id) and of downloads (with a file_id) after repair.
-- uses: clean_quote_numbers, parse_quote_dates, downloaded_quotes
WITH quotes AS (
    SELECT quote_id, instrument_id, quote_day, [price, open_price, high_price, low_price] AS numbers
    FROM parse_quote_dates JOIN clean_quote_numbers USING (quote_id)
    UNION ALL BY NAME
    SELECT * FROM downloaded_quotes
), banded AS (
    SELECT *, numbers[1] AS price,
           list_avg([x FOR x IN numbers[2:4] IF x > 50 AND x < 5000]) AS fallback,
           if(year(quote_day) < 2000, 50, 200) AS low, if(year(quote_day) < 2000, 2000, 5000) AS high
    FROM quotes
)
SELECT quote_id, file_id, instrument_id, quote_day,
       CASE WHEN quote_day IS NULL THEN NULL
            WHEN price BETWEEN low AND high THEN price
            WHEN price IS NULL OR fallback BETWEEN low AND high THEN fallback END AS ounce_price,
       CASE WHEN quote_day IS NULL THEN 'bad_date'
            WHEN price BETWEEN low AND high THEN 'kept'
            WHEN ounce_price IS NOT NULL THEN 'fallback' ELSE 'unusable' END AS outcome
FROM banded

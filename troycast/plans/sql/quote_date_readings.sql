-- Both readings of every date text in the feed or in a download.
-- uses: load_quote_files
WITH texts AS (
    SELECT quote_date FROM price_quotes UNION SELECT quote_date FROM load_quote_files
), rebuilt AS (
    SELECT quote_date,
           array_to_string([trim(p, E' \t\r\n') FOR p IN string_split(quote_date, '-')[1:3]], '-') AS tidy
    FROM texts
)
SELECT quote_date,
       CASE WHEN regexp_full_match(quote_date, '[0-9]{1,2}-[0-9]{1,2}-[1-9][0-9]{3}')
            THEN try_strptime(quote_date, '%m-%d-%Y')::DATE END AS strict_day,
       CASE WHEN regexp_full_match(tidy, '[0-9]{1,2}-[0-9]{1,2}-[1-9][0-9]{3}')
            THEN try_strptime(tidy, '%m-%d-%Y')::DATE END AS loose_day
FROM rebuilt

SELECT DISTINCT request_id, instrument_id,
       CASE WHEN month_year IS NULL OR month_year = '' THEN 'missing'
            WHEN NOT regexp_full_match(month_year, '[0-9]{4}-(0[1-9]|1[0-2])') THEN 'malformed'
            WHEN TRY_CAST(month_year[1:4] AS INTEGER) NOT BETWEEN 1977 AND 2050 THEN 'out_of_range'
            ELSE 'ok' END AS status,
       if(status = 'ok', TRY_CAST(month_year || '-01' AS DATE), NULL) AS target_month
FROM forecast_requests

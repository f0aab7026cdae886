-- uses: panel
WITH cells AS (
    SELECT * FROM panel
    UNPIVOT INCLUDE NULLS (x FOR series_name IN (COLUMNS(* EXCLUDE (instrument_id, month_start))))
)
SELECT instrument_id, series_name, display_label, frequency, count(x) AS months_with_value,
       min(month_start) FILTER (x IS NOT NULL) AS first_month,
       max(month_start) FILTER (x IS NOT NULL) AS last_month
FROM cells JOIN series_catalog USING (series_name)
GROUP BY ALL

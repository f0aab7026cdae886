WITH cells AS (
    SELECT month_start, column_name, if(isnan(cell), NULL, cell) AS x
    FROM stored_panels UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id, instrument_id, month_start, received_at))))
)
SELECT column_name, count(month_start) AS row_count, row_count - count(x) AS missing_count,
       min(x) AS min_value, max(x) AS max_value,
       min(month_start) FILTER (x IS NOT NULL) AS first_month,
       max(month_start) FILTER (x IS NOT NULL) AS last_month
FROM (SELECT series_name AS column_name FROM series_catalog) LEFT JOIN cells USING (column_name)
GROUP BY column_name

WITH steps AS (
    SELECT *, month_start < lag(month_start) OVER (PARTITION BY instrument_id ORDER BY row_id) AS back
    FROM stored_panels
)
SELECT instrument_id, count(*) FILTER (back) AS backward_steps,
       min(row_id) FILTER (back) AS first_row_id, if(backward_steps > 0, 'warn', 'pass') AS status
FROM steps
GROUP BY instrument_id

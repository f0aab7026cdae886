-- uses: panel
SELECT * FROM (
    SELECT *, (1 + list_count([*COLUMNS(* EXCLUDE (instrument_id, month_start))]))::INTEGER
        AS present_cells
    FROM panel
)
WHERE present_cells >= 6

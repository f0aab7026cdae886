-- uses: panel
WITH filled AS (
    SELECT instrument_id, month_start,
           coalesce(last_value(COLUMNS('^(cpi|policy_rate|usd_.*|yield_10y)$') IGNORE NULLS) OVER earlier,
                    last_value(COLUMNS('^(cpi|policy_rate|usd_.*|yield_10y)$') IGNORE NULLS) OVER later),
           list_count([*COLUMNS('^(cpi|policy_rate|usd_.*|yield_10y)$')]) AS known
    FROM panel
    WINDOW earlier AS (PARTITION BY instrument_id ORDER BY month_start),
           later AS (PARTITION BY instrument_id ORDER BY month_start DESC)
)
SELECT * EXCLUDE (known),
       (list_count([*COLUMNS('^(cpi|policy_rate|usd_.*|yield_10y)$')]) - known)::INTEGER AS filled_cells
FROM filled

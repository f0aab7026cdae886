-- uses: panel, study_months
WITH calendar AS (
    SELECT instrument_id, unnest((SELECT list(month_start) FROM study_months)) AS month_start
    FROM (SELECT DISTINCT instrument_id FROM panel)
)
SELECT *, panel.month_start IS NULL AS added
FROM calendar LEFT JOIN panel USING (instrument_id, month_start)

-- uses: complete_calendar, check_timeline
SELECT instrument_id, month_start,
       CASE WHEN month_start < first_month THEN 'before' WHEN month_start > last_month THEN 'after'
            ELSE 'inside' END AS gap_kind
FROM complete_calendar JOIN check_timeline USING (instrument_id)
WHERE added

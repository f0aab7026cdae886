-- The first stored row of each instrument and month, with NaN as null.
SELECT instrument_id, month_start,
       if(isnan(COLUMNS(* EXCLUDE (row_id, instrument_id, month_start, received_at))), NULL,
          COLUMNS(* EXCLUDE (row_id, instrument_id, month_start, received_at)))
FROM stored_panels
QUALIFY row_number() OVER (PARTITION BY instrument_id, month_start ORDER BY row_id) = 1

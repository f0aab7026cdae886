-- uses: indicator_file_cells, indicator_date_readings
SELECT file_id, line_no, market_id, series_name, obs_day,
       CASE WHEN regexp_full_match(number, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND isfinite(TRY_CAST(number AS DOUBLE)) THEN TRY_CAST(number AS DOUBLE) END AS obs_value
FROM indicator_file_cells LEFT JOIN indicator_date_readings USING (observation_date)

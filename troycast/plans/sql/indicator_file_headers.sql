-- uses: download_lines
WITH headers AS (
    SELECT f.file_id, f.market_id, f.series_name, h.cells AS header, c.header_codes,
           [code FOR code IN c.header_codes IF list_contains(h.cells, code)][1] AS code
    FROM indicator_files f
    LEFT JOIN download_lines h ON h.kind = 'indicators' AND h.file_id = f.file_id AND h.line_no = 1
    LEFT JOIN series_catalog c ON c.series_name = f.series_name
)
SELECT file_id, market_id, series_name, header,
       CASE WHEN header IS NULL THEN 'no_header'
            WHEN header_codes IS NULL THEN 'unknown_series'
            WHEN NOT list_contains(header, 'observation_date') THEN 'no_date_column'
            WHEN code IS NULL THEN 'no_value_column' ELSE 'ok' END AS status,
       if(status = 'ok', code, NULL) AS value_code
FROM headers

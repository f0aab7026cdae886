-- uses: download_lines, indicator_file_headers
SELECT file_id, line_no, market_id, series_name,
       cells[list_position(header, 'observation_date')] AS observation_date,
       trim(translate(cells[list_position(header, value_code)], ',"', ''), E' \t\r\n') AS number
FROM indicator_file_headers JOIN download_lines USING (file_id)
WHERE kind = 'indicators' AND status = 'ok' AND line_no > 1 AND len(cells) <= len(header)

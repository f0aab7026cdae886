-- uses: download_lines
SELECT file_id, l.line_no, f.instrument_id,
       l.cells[list_position(h.cells, 'Date')] AS quote_date,
       l.cells[list_position(h.cells, 'Price')] AS price,
       l.cells[list_position(h.cells, 'Open')] AS open_price,
       l.cells[list_position(h.cells, 'High')] AS high_price,
       l.cells[list_position(h.cells, 'Low')] AS low_price,
       l.cells[list_position(h.cells, 'Vol.')] AS volume,
       l.cells[list_position(h.cells, 'Change %')] AS change_pct
FROM download_lines h JOIN download_lines l USING (kind, file_id) JOIN quote_files f USING (file_id)
WHERE kind = 'quotes' AND h.line_no = 1 AND l.line_no > 1 AND len(l.cells) <= len(h.cells)
  AND list_has_all(h.cells, ['Date', 'Price', 'Open', 'High', 'Low'])

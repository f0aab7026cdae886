-- uses: download_lines, indicator_file_headers
WITH lines AS (
    SELECT h.*, l.line_no, l.cells, coalesce(len(l.cells) <= len(h.header), false) AS is_good
    FROM indicator_file_headers h
    LEFT JOIN download_lines l
      ON l.kind = 'indicators' AND l.file_id = h.file_id AND l.line_no > 1 AND h.header IS NOT NULL
)
SELECT file_id, status, value_code, coalesce(len(header), 0)::INTEGER AS column_count,
       count(*) FILTER (is_good) AS row_count, count(line_no) FILTER (NOT is_good) AS bad_lines,
       coalesce(sum(len(header) - list_count(cells)) FILTER (is_good), 0)::BIGINT AS missing_cells
FROM lines
GROUP BY ALL

-- Every physical line of every download with its cells, which are null if a quote is left open.
WITH files AS (
    SELECT 'quotes' AS kind, file_id, csv_text FROM quote_files
    UNION ALL SELECT 'indicators', file_id, csv_text FROM indicator_files
), split AS (
    SELECT kind, file_id,
           regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n') AS lines
    FROM files
), numbered AS (
    SELECT kind, file_id, generate_subscripts(lines, 1)::INTEGER AS line_no, unnest(lines) AS line
    FROM split
)
SELECT kind, file_id, line_no,
       CASE WHEN len(string_split(line, '"')) % 2 = 1 THEN [
           nullif(if(c LIKE '"%"', replace(c[2:-2], '""', '"'), c), '')
           FOR c IN regexp_extract_all(line || ',', '((?:[^",]|"[^"]*")*),', 1)] END AS cells
FROM numbered
WHERE line <> ''

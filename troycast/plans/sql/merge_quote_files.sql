-- uses: repaired_quotes
WITH ranked AS (
    SELECT q.*, date_trunc('month', quote_day)::DATE AS month_start,
           rank() OVER (PARTITION BY q.instrument_id, quote_day
                        ORDER BY f.delivered_at DESC NULLS LAST, f.file_id DESC) = 1 AS wins
    FROM repaired_quotes q LEFT JOIN quote_files f ON f.file_id = q.file_id
    WHERE quote_day IS NOT NULL
)
SELECT instrument_id, month_start, count(*) FILTER (wins) AS quote_count,
       avg(ounce_price) FILTER (wins) AS ounce_price,
       CASE WHEN count(file_id) = 0 THEN 'kept' WHEN count(quote_id) = 0 THEN 'inserted'
            ELSE 'updated' END AS change_kind
FROM ranked
GROUP BY ALL

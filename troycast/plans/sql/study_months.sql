SELECT unnest(generate_series(DATE '1975-01-01', DATE '2025-12-01', INTERVAL 1 MONTH))::DATE
    AS month_start

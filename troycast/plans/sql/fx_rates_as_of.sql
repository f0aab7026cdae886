-- uses: valid_requests, panel
SELECT request_id, p.month_start AS rates_month, COLUMNS('^usd_')
FROM valid_requests r
ASOF LEFT JOIN panel p ON p.instrument_id = r.instrument_id AND r.target_month >= p.month_start

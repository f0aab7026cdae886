-- uses: valid_requests, panel
SELECT request_id, p.month_start AS anchor_month,
       if(p.month_start IS NULL, 70.0, price_per_gram) AS anchor_price,
       p.month_start IS NULL AS defaulted
FROM valid_requests r
ASOF LEFT JOIN panel p ON p.instrument_id = r.instrument_id AND r.target_month > p.month_start

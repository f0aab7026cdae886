-- uses: check_extreme_drops, check_flat_prices, check_price_floor, check_range_variation
-- uses: check_stored_order, check_timeline, check_unique_months
WITH results AS (
    SELECT instrument_id, 'check_extreme_drops' AS name, status FROM check_extreme_drops
    UNION SELECT instrument_id, 'check_flat_prices', status FROM check_flat_prices
    UNION SELECT instrument_id, 'check_price_floor', status FROM check_price_floor
    UNION SELECT instrument_id, 'check_range_variation', status FROM check_range_variation
    UNION SELECT instrument_id, 'check_stored_order', status FROM check_stored_order
    UNION SELECT instrument_id, 'check_timeline', status FROM check_timeline
    UNION SELECT instrument_id, 'check_unique_months', status FROM check_unique_months
), verdicts AS (
    SELECT instrument_id,
           coalesce(list(name ORDER BY name) FILTER (status = 'fail'), []) AS failed,
           coalesce(list(name ORDER BY name) FILTER (status = 'warn'), []) AS warned
    FROM results GROUP BY ALL
)
SELECT instrument_id,
       CASE WHEN len(failed) > 0 THEN 'fail' WHEN len(warned) > 0 THEN 'warn' ELSE 'pass' END AS status,
       failed, warned, if(len(failed) > 0, 0, row_count) AS published_rows
FROM verdicts JOIN check_unique_months USING (instrument_id)

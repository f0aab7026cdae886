-- uses: repair_quote_prices
WITH prices AS (
    SELECT r.instrument_id, q.received_at, quote_id AS price_id, r.quote_day AS price_day,
           r.ounce_price / 31.1035 AS price
    FROM repair_quote_prices r JOIN price_quotes q USING (quote_id)
    WHERE r.quote_day IS NOT NULL AND r.ounce_price > 0
    UNION ALL
    SELECT instrument_id, received_at, row_id, month_start, price_per_gram
    FROM stored_panels WHERE price_per_gram > 0 AND NOT isnan(price_per_gram)
), arrivals AS (
    SELECT instrument_id, received_at,
           max(struct_pack(price_day, received_at, price_id, price)) AS newest
    FROM prices GROUP BY instrument_id, received_at
), knowledge AS (
    SELECT instrument_id, received_at,
           max(newest) OVER (PARTITION BY instrument_id ORDER BY received_at) AS known
    FROM arrivals
)
SELECT r.*, k.known.price_day, k.known.price AS price_per_gram, k.known.received_at,
       CAST(CAST(r.requested_at AS DATE) - k.known.price_day AS INTEGER) AS age_days
FROM (SELECT DISTINCT request_id, instrument_id, requested_at FROM forecast_requests) r
ASOF LEFT JOIN knowledge k ON k.instrument_id = r.instrument_id AND r.requested_at > k.received_at

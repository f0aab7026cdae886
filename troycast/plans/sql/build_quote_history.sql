-- uses: repair_quote_prices, dedup_indicator_observations
WITH numbered AS (
    SELECT quote_id, instrument_id, quote_day, ounce_price / 31.1035 AS price,
           row_number() OVER (PARTITION BY instrument_id ORDER BY quote_day, quote_id) AS i
    FROM repair_quote_prices WHERE quote_day IS NOT NULL
), known AS (
    SELECT * FROM numbered WHERE price IS NOT NULL
), filled AS (
    SELECT m.quote_id, m.instrument_id, m.quote_day, m.i AS position_no,
           coalesce(m.price, a.price + (b.price - a.price) * (m.i - a.i) / (b.i - a.i), a.price, b.price)
               AS price_per_gram,
           m.price IS NULL AND price_per_gram IS NOT NULL AS imputed
    FROM numbered m
    ASOF LEFT JOIN known a ON m.instrument_id = a.instrument_id AND m.i > a.i
    ASOF LEFT JOIN known b ON m.instrument_id = b.instrument_id AND m.i < b.i
), closes AS (
    SELECT instrument_id, quote_day, arg_max(price_per_gram, position_no) AS price
    FROM filled GROUP BY ALL
), observed AS (
    SELECT * FROM dedup_indicator_observations WHERE obs_value IS NOT NULL
), asked AS (
    SELECT DISTINCT market_id, quote_day FROM filled JOIN instruments USING (instrument_id)
), earliest AS (
    SELECT market_id, series_name, arg_min(obs_value, obs_day) AS obs_value FROM observed GROUP BY ALL
), latest AS (
    SELECT a.market_id, a.quote_day, e.series_name, coalesce(o.obs_value, e.obs_value) AS obs_value
    FROM asked a JOIN earliest e ON e.market_id = a.market_id
    ASOF LEFT JOIN observed o
      ON o.market_id = e.market_id AND o.series_name = e.series_name AND a.quote_day >= o.obs_day
), wide AS (
    SELECT * FROM latest PIVOT (max(obs_value) FOR series_name IN (
        cpi, policy_rate, usd_inr, usd_aud, usd_cad, usd_jpy, usd_chf, usd_gbp, yield_10y))
)
SELECT f.*, c.price AS prior_price, w.* EXCLUDE (market_id, quote_day)
FROM filled f
ASOF LEFT JOIN closes c ON c.instrument_id = f.instrument_id AND f.quote_day > c.quote_day
LEFT JOIN instruments i ON i.instrument_id = f.instrument_id
LEFT JOIN wide w ON w.market_id = i.market_id AND w.quote_day = f.quote_day

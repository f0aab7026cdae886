-- uses: repair_quote_prices
WITH priced AS (
    SELECT quote_id, instrument_id, quote_day, ounce_price / 31.1035 AS price
    FROM repair_quote_prices WHERE quote_day IS NOT NULL AND ounce_price > 0
), compared AS (
    SELECT *, ln(price / lag(price) OVER lines) AS line_return,
           quantile_disc(price, 0.5) OVER (lines ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) AS typical_price,
           coalesce(list(price) OVER (lines ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING), []) AS earlier,
           coalesce(list(price) OVER (lines ROWS BETWEEN 1 FOLLOWING AND 3 FOLLOWING), []) AS later
    FROM priced
    WINDOW lines AS (PARTITION BY instrument_id ORDER BY quote_day, quote_id)
)
SELECT quote_id, instrument_id, quote_day, price AS price_per_gram, line_return,
       stddev_samp(line_return) OVER (
           PARTITION BY instrument_id ORDER BY quote_day, quote_id ROWS 2 PRECEDING) AS line_volatility,
       typical_price,
       len(earlier) + len(later) >= 2
       AND (earlier = [] OR 2 * len([p FOR p IN earlier IF p > 2 * price OR price > 2 * p]) > len(earlier))
       AND (later = [] OR 2 * len([p FOR p IN later IF p > 2 * price OR price > 2 * p]) > len(later))
           AS is_spike
FROM compared

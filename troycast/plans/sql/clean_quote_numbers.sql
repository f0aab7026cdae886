WITH cells AS (
    SELECT quote_id, [price, open_price, high_price, low_price] AS texts FROM price_quotes
), bare AS (
    SELECT *, [trim(translate(t, ',"', ''), E' \t\r\n') FOR t IN texts] AS trimmed FROM cells
), parsed AS (
    SELECT *, [
        CASE WHEN regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(TRY_CAST(t AS DOUBLE)) THEN TRY_CAST(t AS DOUBLE) END
        FOR t IN trimmed] AS numbers
    FROM bare
)
SELECT quote_id, numbers[1] AS price, numbers[2] AS open_price, numbers[3] AS high_price,
       numbers[4] AS low_price, (list_count(texts) - list_count(numbers))::INTEGER AS unreadable
FROM parsed

-- uses: panel
WITH rounded AS (
    SELECT instrument_id, month_start,
           COLUMNS(* EXCLUDE (instrument_id, month_start))::VARCHAR::DECIMAL(18, 4)::DOUBLE
    FROM panel
)
SELECT instrument_id, strftime(month_start, '%Y-%m-%d') AS date_text, price_per_gram AS price,
       MAP {'INR': usd_inr, 'AUD': usd_aud, 'CAD': usd_cad,
            'JPY': usd_jpy, 'CHF': usd_chf, 'GBP': usd_gbp} AS fx_rates
FROM rounded

-- uses: forecast_questions, panel
WITH recent AS (
    SELECT instrument_id, target_month, month_start, price_per_gram
    FROM forecast_questions JOIN panel USING (instrument_id)
    WHERE month_start < target_month
    QUALIFY row_number() OVER (PARTITION BY instrument_id, target_month ORDER BY month_start DESC) <= 13
)
SELECT instrument_id, target_month, list(price_per_gram ORDER BY month_start) AS prices,
       max(month_start) AS price_month
FROM recent
WHERE price_per_gram > 0
GROUP BY ALL

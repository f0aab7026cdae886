-- uses: predictor_names
WITH models AS (
    SELECT *, (SELECT names FROM predictor_names) AS known,
           ['date', 'month_start', 'return_next', 'log_price_next', 'price_next'] AS leaking
    FROM model_registry
)
SELECT model_id, [p FOR p IN predictors IF list_contains(leaking, p)] AS forbidden,
       [p FOR p IN predictors IF NOT list_contains(known || leaking, p)] AS unknown_names,
       CASE WHEN len(forbidden) > 0 THEN 'fail' WHEN len(unknown_names) > 0 THEN 'warn'
            ELSE 'pass' END AS status
FROM models

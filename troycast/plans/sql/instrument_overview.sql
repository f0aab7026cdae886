-- uses: correlation_matrix, select_best_model, scorecards, backtest_table
WITH correlations AS (
    SELECT instrument_id, max(r) FILTER (column_b = 'cpi_yoy') AS corr_cpi_yoy,
           max(r) FILTER (column_b = 'real_rate') AS corr_real_rate,
           max(r) FILTER (column_b = 'policy_rate') AS corr_policy_rate
    FROM correlation_matrix WHERE column_a = 'log_price' GROUP BY ALL
), shown AS (
    SELECT instrument_id, map_from_entries(list(
               (model_name, [if(r > 0, r, 0) FOR r IN [train_r2, val_r2, test_r2]])
               ORDER BY model_name)) AS scores
    FROM (SELECT * FROM scorecards QUALIFY run_no = max(run_no) OVER (PARTITION BY instrument_id))
    GROUP BY ALL
)
SELECT instrument_id, best_model, accuracy, val_mae, val_rmse,
       corr_cpi_yoy, corr_real_rate, corr_policy_rate, coalesce(scores, MAP {}) AS shown_r2,
       (SELECT count(*) FROM backtest_table b WHERE b.instrument_id = c.instrument_id) AS backtest_months
FROM correlations c
LEFT JOIN select_best_model USING (instrument_id)
LEFT JOIN shown USING (instrument_id)

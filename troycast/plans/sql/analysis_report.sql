-- uses: correlation_matrix, ranked_importances, backtest_table, coverage_summary
SELECT 'correlation' AS section_name, instrument_id AS owner_id, column_a AS subject,
       column_b AS detail, r AS figure
FROM correlation_matrix
UNION ALL
SELECT 'importance', model_id, model_name, predictor, importance
FROM ranked_importances JOIN model_registry USING (model_id, model_name)
WHERE is_live AND rank_no <= 15
UNION ALL
SELECT 'backtest', instrument_id, source, strftime(month_start, '%Y-%m'), price
FROM backtest_table
UNPIVOT (price FOR source IN (actual, boost_depthwise, boost_leafwise, forest, ensemble))
UNION ALL
SELECT 'coverage', instrument_id, series_name,
       coalesce(strftime(first_month, '%Y-%m') || ' to ' || strftime(last_month, '%Y-%m'), 'none'),
       months_with_value
FROM coverage_summary

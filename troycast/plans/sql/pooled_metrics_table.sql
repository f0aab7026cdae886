-- uses: split_predictions
WITH errors AS (
    SELECT split_name, model_name, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae,
           1 - avg((predicted - return_next) ^ 2) / nullif(var_pop(return_next), 0) AS r2
    FROM split_predictions GROUP BY ALL
), names AS (
    SELECT unnest(['boost_depthwise', 'boost_leafwise', 'forest', 'ensemble', 'naive']) AS model_name
)
PIVOT (SELECT * FROM names LEFT JOIN errors USING (model_name))
ON split_name IN ('train', 'val', 'test')
USING max(rmse) AS rmse, max(mae) AS mae, max(r2) AS r2

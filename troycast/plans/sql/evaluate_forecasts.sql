-- uses: split_predictions
SELECT instrument_id, split_name, model_name, count(*) AS row_count,
       sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae,
       CASE WHEN count(DISTINCT return_next) > 1
            THEN 1 - avg((predicted - return_next) ^ 2) / var_pop(return_next) END AS r2
FROM split_predictions
GROUP BY ALL

WITH listed AS (
    SELECT model_id, model_name, unnest(predictors) AS predictor,
           generate_subscripts(predictors, 1) - 1 AS predictor_no
    FROM model_registry
), splits AS (
    SELECT *, gain / sum(gain) OVER (PARTITION BY model_id, tree_no)
                   / count(DISTINCT tree_no) OVER (PARTITION BY model_id) AS share
    FROM model_nodes WHERE NOT is_leaf
), rated AS (
    SELECT model_id, model_name, predictor, coalesce(CASE model_name
               WHEN 'boost_depthwise' THEN avg(gain) / sum(avg(gain)) OVER (PARTITION BY model_id)
               WHEN 'boost_leafwise' THEN count(gain)
               ELSE sum(share) END, 0) AS importance
    FROM listed LEFT JOIN splits USING (model_id, predictor_no)
    GROUP BY model_id, model_name, predictor
)
SELECT model_id,
       row_number() OVER (PARTITION BY model_id ORDER BY importance DESC, predictor)::INTEGER AS rank_no,
       model_name, predictor, importance
FROM rated

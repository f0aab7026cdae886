-- Every leaf of every model that can score, with the three tests on the way to it: predictor number
-- p (in the order of predictor_names) must lie above lo and at most at hi. A model's prediction is
-- the sum of `share` over the leaves that a row reaches.
-- uses: predictor_names
WITH RECURSIVE models AS (
    SELECT *, (SELECT names FROM predictor_names) AS names,
           (SELECT max(tree_no) FROM model_nodes n WHERE n.model_id = r.model_id) AS trees
    FROM model_registry r
), walk AS (
    SELECT model_id, tree_no, node_no,
           [{p: 1, lo: '-inf'::DOUBLE, hi: 'inf'::DOUBLE} FOR i IN range(3)] AS tests
    FROM model_nodes WHERE node_no = 0
    UNION ALL
    SELECT model_id, tree_no, unnest([left_no, right_no]),
           [{p: list_position(names, predictors[predictor_no + 1]),
             lo: unnest(['-inf'::DOUBLE, threshold]), hi: unnest([threshold, 'inf'::DOUBLE])}] || tests
    FROM walk JOIN model_nodes USING (model_id, tree_no, node_no) JOIN models USING (model_id)
    WHERE NOT is_leaf
)
SELECT release_no, is_live, model_name, base_return, tree_no, leaf_value,
       if(model_name = 'forest', leaf_value / trees, leaf_value + if(tree_no = 1, base_return, 0)) AS share,
       tests[1].p AS p1, tests[1].lo AS lo1, tests[1].hi AS hi1,
       tests[2].p AS p2, tests[2].lo AS lo2, tests[2].hi AS hi2,
       tests[3].p AS p3, tests[3].lo AS lo3, tests[3].hi AS hi3
FROM walk JOIN model_nodes USING (model_id, tree_no, node_no) JOIN models USING (model_id)
WHERE is_leaf AND list_has_all(names, predictors)

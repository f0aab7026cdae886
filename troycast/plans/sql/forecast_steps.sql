-- The month-by-month path from each start state: driven by the instrument's best model up to the
-- month asked about, and by the ensemble for a year. Step k holds the price after k steps and the
-- returns that the models predicted from the state before it.
-- uses: start_states, select_best_model, tree_leaves
WITH RECURSIVE runs AS (
    SELECT s.*, best_model, date_diff('month', feature_month, target_month) + 1 AS last_step
    FROM start_states s JOIN select_best_model USING (instrument_id)
    UNION ALL
    SELECT *, 'ensemble', 12 FROM start_states WHERE target_month = feature_month + INTERVAL 1 MONTH
), starts AS (
    SELECT row_number() OVER (ORDER BY instrument_id, best_model, targets) AS path_no, * FROM (
        SELECT instrument_id, best_model, prices, max(last_step) AS last_step,
               [real_rate, real_rate_lag1, policy_rate_lag1, cpi_yoy_lag1, yield_spread] AS frozen,
               list_sort(list(DISTINCT target_month)) AS targets
        FROM runs GROUP BY ALL)
), live_leaves AS MATERIALIZED (
    SELECT * FROM tree_leaves WHERE is_live
), walk AS (
    SELECT path_no, best_model, frozen, last_step, 0 AS step_no, prices,
           NULL::DOUBLE[] AS predicted, NULL::DOUBLE AS chosen
    FROM starts
    UNION ALL (
        WITH inputs AS (
            SELECT path_no, [
                ln(prices[-1] / coalesce(prices[-2], prices[-1])),
                ln(prices[-1] / coalesce(prices[-4], prices[-2], prices[-1])),
                ln(prices[-1] / coalesce(prices[-7], prices[-4], prices[-2], prices[-1])),
                ln(prices[-1] / coalesce(prices[-13], prices[-7], prices[-4], prices[-2], prices[-1])),
                list_avg([prices[-k] FOR k IN [3, 2, 1]]) / prices[-1],
                coalesce(list_stddev_samp([ln(prices[-k] / prices[-k - 1]) FOR k IN [3, 2, 1]]), 0.02)
            ] || frozen AS x
            FROM walk WHERE step_no < last_step
        ), scores AS (
            SELECT path_no, [sum(share) FILTER (model_name = 'boost_depthwise'),
                             sum(share) FILTER (model_name = 'boost_leafwise'),
                             sum(share) FILTER (model_name = 'forest'), sum(share) / 3] AS scored
            FROM inputs JOIN live_leaves
              ON x[p1] > lo1 AND x[p1] <= hi1 AND x[p2] > lo2 AND x[p2] <= hi2
             AND x[p3] > lo3 AND x[p3] <= hi3
            GROUP BY path_no
        ), picked AS (
            SELECT *, scored[list_position(
                ['boost_depthwise', 'boost_leafwise', 'forest', 'ensemble'], best_model)] AS pick
            FROM walk JOIN scores USING (path_no)
        )
        SELECT path_no, best_model, frozen, last_step, step_no + 1,
               if(len(prices) = 13, prices[2:], prices)
                   || [prices[-1] * exp(least(greatest(pick, ln(0.95)), ln(1.10)))],
               scored, pick
        FROM picked
    )
)
SELECT s.instrument_id, unnest(s.targets) AS target_month, s.best_model, w.step_no,
       w.prices[-1] AS price, w.predicted, w.chosen
FROM walk w JOIN starts s USING (path_no)
WHERE w.step_no > 0

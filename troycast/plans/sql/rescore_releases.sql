-- uses: split_by_time, reached_leaves
WITH members AS (
    SELECT instrument_id, month_start, release_no, model_name,
           sum(share ORDER BY tree_no) AS predicted
    FROM reached_leaves GROUP BY ALL
), predictions AS (
    SELECT * FROM members
    UNION ALL
    SELECT instrument_id, month_start, release_no, 'ensemble', avg(predicted)
    FROM members GROUP BY ALL HAVING count(*) = 3
), errors AS (
    SELECT instrument_id, release_no, model_name, split_name,
           {rmse: sqrt(avg(miss * miss)), mae: avg(abs(miss) ORDER BY month_start),
            r2: CASE WHEN count(DISTINCT return_next) > 1
                     THEN 1 - avg((predicted - return_next) ^ 2) / var_pop(return_next) END} AS figures
    FROM (SELECT *, price_per_gram * (exp(predicted) - exp(return_next)) AS miss
          FROM predictions JOIN split_by_time USING (instrument_id, month_start))
    GROUP BY instrument_id, release_no, model_name, split_name
), wanted AS (
    SELECT *, unnest(['boost_depthwise', 'boost_leafwise', 'forest', 'ensemble']) AS model_name,
           unnest([1, 2, 3, 4]) AS place
    FROM (SELECT instrument_id, unnest((SELECT list(DISTINCT release_no) FROM model_registry)) AS release_no
          FROM (SELECT DISTINCT instrument_id FROM split_by_time))
), cards AS (
    SELECT instrument_id, release_no, model_name, place, count(split_name) > 0 AS can_score,
           any_value(figures) FILTER (split_name = 'train') AS train,
           any_value(figures) FILTER (split_name = 'val') AS val,
           any_value(figures) FILTER (split_name = 'test') AS test
    FROM wanted LEFT JOIN errors USING (instrument_id, release_no, model_name)
    GROUP BY ALL
)
SELECT instrument_id, release_no, model_name, can_score,
       train.rmse AS train_rmse, train.mae AS train_mae, train.r2 AS train_r2,
       val.rmse AS val_rmse, val.mae AS val_mae, val.r2 AS val_r2,
       test.rmse AS test_rmse, test.mae AS test_mae, test.r2 AS test_r2,
       val.mae IS NOT NULL AND 1 = row_number() OVER (
           PARTITION BY instrument_id ORDER BY val.mae NULLS LAST, release_no DESC, place) AS is_best
FROM cards

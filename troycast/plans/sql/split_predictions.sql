-- uses: split_by_time, score_models
WITH wide AS (
    SELECT s.*, 0::DOUBLE AS naive, split_name, price_per_gram, return_next
    FROM score_models s JOIN split_by_time USING (instrument_id, month_start)
)
SELECT *, price_per_gram * (exp(predicted) - exp(return_next)) AS miss
FROM wide UNPIVOT (predicted FOR model_name IN (boost_depthwise, boost_leafwise, forest, ensemble, naive))

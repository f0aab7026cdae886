-- uses: split_by_time, reached_leaves
WITH wanted AS (
    SELECT unnest((SELECT list(DISTINCT release_no) FROM model_registry)) AS release_no,
           instrument_id, month_start, price_per_gram
    FROM split_by_time WHERE split_name = 'test'
)
SELECT release_no, instrument_id, month_start, count(DISTINCT model_name)::INTEGER AS members,
       price_per_gram * exp(sum(share) FILTER (model_name = 'boost_depthwise')) AS boost_depthwise,
       price_per_gram * exp(sum(share) FILTER (model_name = 'boost_leafwise')) AS boost_leafwise,
       price_per_gram * exp(sum(share) FILTER (model_name = 'forest')) AS forest,
       price_per_gram * exp(sum(share) / members) AS ensemble
FROM wanted LEFT JOIN reached_leaves USING (release_no, instrument_id, month_start)
GROUP BY release_no, instrument_id, month_start, price_per_gram

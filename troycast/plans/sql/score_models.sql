-- uses: reached_leaves
SELECT instrument_id, month_start,
       sum(share) FILTER (model_name = 'boost_depthwise') AS boost_depthwise,
       sum(share) FILTER (model_name = 'boost_leafwise') AS boost_leafwise,
       sum(share) FILTER (model_name = 'forest') AS forest, sum(share) / 3 AS ensemble
FROM reached_leaves
WHERE is_live
GROUP BY ALL

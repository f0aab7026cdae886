-- Each scorecard once, with NaN as null and a candidate's place in the tie order.
SELECT DISTINCT instrument_id, run_no, model_name,
       if(isnan(COLUMNS('_(rmse|mae|r2)$')), NULL, COLUMNS('_(rmse|mae|r2)$')),
       list_position(['boost_depthwise', 'boost_leafwise', 'forest', 'ensemble'], model_name) AS place
FROM model_scorecards

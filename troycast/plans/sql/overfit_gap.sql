-- uses: scorecards
SELECT instrument_id, run_no, model_name, train_mae, val_mae, val_mae - train_mae AS gap
FROM scorecards
WHERE model_name IN ('boost_depthwise', 'boost_leafwise', 'forest', 'ridge')

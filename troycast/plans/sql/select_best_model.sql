-- uses: scorecards, rank_models
SELECT instrument_id, run_no, model_name AS best_model, s.val_mae, s.val_rmse, s.val_r2,
       if(s.val_r2 > 0, s.val_r2, 0) AS accuracy
FROM rank_models JOIN scorecards s USING (instrument_id, run_no, model_name)
WHERE rank_no = 1
  AND run_no = (SELECT max(run_no) FROM scorecards o WHERE o.instrument_id = s.instrument_id)

-- uses: split_by_time, panel, forecast_steps
SELECT o.instrument_id, s.step_no AS horizon, count(*) AS origin_count,
       avg(abs(s.price - a.price_per_gram)) AS mae, sqrt(avg((s.price - a.price_per_gram) ^ 2)) AS rmse,
       avg(abs(o.price_per_gram - a.price_per_gram)) AS naive_mae
FROM split_by_time o
JOIN forecast_steps s
  ON s.instrument_id = o.instrument_id AND s.target_month = o.month_start + INTERVAL 1 MONTH
JOIN panel a
  ON a.instrument_id = o.instrument_id AND a.month_start = o.month_start + to_months(s.step_no)
WHERE o.split_name = 'test' AND s.best_model = 'ensemble' AND s.step_no <= 12 AND a.price_per_gram > 0
GROUP BY ALL

-- Every instrument and month that a request, a forecast path or a backtest asks about.
-- uses: valid_requests, panel, split_by_time
SELECT instrument_id, target_month FROM valid_requests
UNION SELECT instrument_id, DATE '2050-12-01' FROM panel
UNION SELECT instrument_id, (month_start + INTERVAL 1 MONTH)::DATE FROM split_by_time
      WHERE split_name = 'test'

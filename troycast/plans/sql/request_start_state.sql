-- uses: valid_requests, start_states
SELECT * FROM valid_requests JOIN start_states USING (instrument_id, target_month)

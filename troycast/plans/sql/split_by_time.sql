-- uses: build_feature_table, split_months
SELECT instrument_id, month_start, split_name, f.* EXCLUDE (instrument_id, month_start)
FROM build_feature_table f JOIN split_months USING (month_start)

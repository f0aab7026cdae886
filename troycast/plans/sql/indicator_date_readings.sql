-- The day of every date text in the feed or in a download.
-- uses: indicator_file_cells
WITH texts AS (
    SELECT observation_date FROM indicator_obs
    UNION SELECT observation_date FROM indicator_file_cells
), trimmed AS (
    SELECT observation_date, trim(observation_date, E' \t\r\n') AS t FROM texts
)
SELECT observation_date, CASE
    WHEN regexp_full_match(t, '[1-9][0-9]{3}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(t, '%Y-%m-%d')
    WHEN regexp_full_match(t, '[0-9]{1,2}-[0-9]{1,2}-[1-9][0-9]{3}') THEN try_strptime(t, '%d-%m-%Y')
    WHEN regexp_full_match(t, '[1-9][0-9]{3}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(t, '%Y/%m/%d')
END::DATE AS obs_day
FROM trimmed

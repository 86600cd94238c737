-- The daily index with the run of rainless days.
-- uses: daily_index
WITH dry AS (
    SELECT station_id, obs_date,
           obs_date - (row_number() OVER (PARTITION BY station_id ORDER BY obs_date))::INTEGER AS run
    FROM daily_index
    WHERE rain_mm = 0
)
SELECT station_id, obs_date, temp_max, humidity, rain_mm, nesterov, risk,
       (count(run) OVER (PARTITION BY station_id, run ORDER BY obs_date))::INTEGER AS dry_days
FROM daily_index LEFT JOIN dry USING (station_id, obs_date)

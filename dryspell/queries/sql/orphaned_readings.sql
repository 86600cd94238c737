-- The stored readings whose station or time is missing from its dimension.
SELECT reading_id, station_id, observed_at,
       station_id NOT IN (SELECT station_id FROM silver_stations) AS station_missing,
       NOT EXISTS (SELECT * FROM silver_times
                   WHERE obs_date = timezone('UTC', observed_at)::DATE
                     AND obs_hour = strftime(timezone('UTC', observed_at), '%H:%M:%S')) AS time_missing
FROM silver_readings
WHERE station_missing OR time_missing

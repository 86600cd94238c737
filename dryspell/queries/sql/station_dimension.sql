-- The stations of the bronze delivery, numbered in order of their fields.
-- uses: valid_bronze_readings
SELECT row_number() OVER (ORDER BY region, state, station_name, station_code, latitude, longitude, altitude, founded)
           AS station_id,
       region, state, station_name, station_code, latitude, longitude, altitude, founded,
       min(observed_at) AS first_at, max(observed_at) AS last_at, count(DISTINCT observed_at) AS readings
FROM valid_bronze_readings
GROUP BY region, state, station_name, station_code, latitude, longitude, altitude, founded

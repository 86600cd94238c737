-- The stored stations and those that the bronze delivery brings.
-- uses: valid_bronze_readings
WITH unknown AS (
    SELECT region, state, station_name, station_code, latitude, longitude, altitude, founded, min(load_seq) AS arrival
    FROM valid_bronze_readings
    ANTI JOIN silver_stations USING (region, state, station_name, station_code, latitude, longitude, altitude, founded)
    GROUP BY ALL
)
SELECT *, false AS is_new FROM silver_stations
UNION ALL
SELECT (SELECT coalesce(max(station_id), 0) FROM silver_stations) + row_number() OVER (ORDER BY arrival),
       * EXCLUDE (arrival), true
FROM unknown

-- The valid bronze rows with the lowest id of their station.
-- uses: stations_after_backfill
SELECT station_id, valid_bronze_readings.*
FROM valid_bronze_readings
JOIN stations_after_backfill USING (region, state, station_name, station_code, latitude, longitude, altitude, founded)
QUALIFY station_id = min(station_id) OVER (PARTITION BY load_seq)

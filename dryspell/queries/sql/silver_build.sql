-- Per station and instant, the valid bronze row that was loaded last.
-- uses: valid_bronze_readings
SELECT * EXCLUDE (load_seq) FROM valid_bronze_readings
QUALIFY row_number() OVER (
    PARTITION BY region, state, station_name, station_code, latitude, longitude, altitude, founded, observed_at
    ORDER BY load_seq DESC) = 1

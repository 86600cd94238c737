-- Per station and instant, the valid row of the greatest path and line.
-- uses: valid_file_readings
SELECT * FROM valid_file_readings
QUALIFY row_number() OVER (
    PARTITION BY region, state, station_name, station_code, latitude, longitude, altitude, founded, observed_at
    ORDER BY file_path DESC, line_no DESC) = 1

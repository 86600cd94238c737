-- Per station and instant, the valid row of the latest upload.
-- uses: valid_file_readings
SELECT region, state, station_name, station_code, latitude, longitude, altitude, founded,
       observed_at, file_path, line_no,
       rain_mm, pressure_mb, pressure_max_mb, pressure_min_mb, radiation_kj_m2, temp_air, dew_point, temp_max,
       temp_min, dew_point_max, dew_point_min, humidity_max, humidity_min, humidity, wind_direction_deg,
       wind_gust_ms, wind_speed_ms
FROM valid_file_readings JOIN station_files USING (file_path)
QUALIFY row_number() OVER (
    PARTITION BY region, state, station_name, station_code, latitude, longitude, altitude, founded, observed_at
    ORDER BY modified_at DESC, file_path DESC, line_no DESC) = 1

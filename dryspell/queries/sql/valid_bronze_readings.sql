-- The rows of the bronze delivery that meet every rule of the silver layer.
-- uses: dated_bronze_readings
SELECT load_seq, region, state, station_name, station_code, latitude, longitude, altitude,
       founded_on AS founded, observed_at,
       rain_mm, pressure_mb, pressure_max_mb, pressure_min_mb, radiation_kj_m2, temp_air, dew_point, temp_max,
       temp_min, dew_point_max, dew_point_min, humidity_max, humidity_min, humidity, wind_direction_deg,
       wind_gust_ms, wind_speed_ms
FROM dated_bronze_readings
WHERE COLUMNS(['region', 'state', 'station_name', 'station_code', 'latitude', 'longitude', 'altitude']) IS NOT NULL
  AND founded_on IS NOT NULL AND observed_at IS NOT NULL AND humidities_fit

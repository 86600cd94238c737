-- The stored readings with one row per measure.
-- uses: reading_fields
SELECT reading_id, station_id, observed_at, field_no, field_name, value
FROM (FROM silver_readings UNPIVOT INCLUDE NULLS (value FOR field_name IN (
       rain_mm, pressure_mb, pressure_max_mb, pressure_min_mb, radiation_kj_m2, temp_air, dew_point, temp_max,
       temp_min, dew_point_max, dew_point_min, humidity_max, humidity_min, humidity, wind_direction_deg,
       wind_gust_ms, wind_speed_ms)))
JOIN reading_fields USING (field_name)

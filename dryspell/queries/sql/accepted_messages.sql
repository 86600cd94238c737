-- The typed readings of the messages that break no rule.
-- uses: judged_messages
SELECT msg_offset, region, state, station_name, station_code, latitude, longitude, altitude,
       founded_on AS founded, observed_at,
       rain_mm, pressure_mb, pressure_max_mb, pressure_min_mb, radiation_kj_m2, temp_air, dew_point, temp_max,
       temp_min, dew_point_max, dew_point_min, humidity_max, humidity_min, humidity, wind_direction_deg,
       wind_gust_ms, wind_speed_ms
FROM judged_messages
WHERE reason IS NULL

-- The silver readings once the messages are merged in.
-- uses: current_readings, keyed_messages
SELECT station_id, observed_at,
       rain_mm, pressure_mb, pressure_max_mb, pressure_min_mb, radiation_kj_m2, temp_air, dew_point, temp_max,
       temp_min, dew_point_max, dew_point_min, humidity_max, humidity_min, humidity, wind_direction_deg,
       wind_gust_ms, wind_speed_ms,
       CASE count(msg_offset) OVER copies WHEN 0 THEN 'kept' WHEN count(*) OVER copies THEN 'inserted'
            ELSE 'updated' END AS outcome
FROM (SELECT * FROM current_readings UNION ALL BY NAME SELECT * FROM keyed_messages)
WINDOW copies AS (PARTITION BY station_id, observed_at)
QUALIFY msg_offset IS NOT DISTINCT FROM max(msg_offset) OVER copies

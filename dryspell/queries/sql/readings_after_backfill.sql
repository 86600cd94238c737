-- The silver readings once the bronze delivery is merged in.
-- uses: current_readings, keyed_delivery
SELECT station_id, observed_at,
       rain_mm, pressure_mb, pressure_max_mb, pressure_min_mb, radiation_kj_m2, temp_air, dew_point, temp_max,
       temp_min, dew_point_max, dew_point_min, humidity_max, humidity_min, humidity, wind_direction_deg,
       wind_gust_ms, wind_speed_ms,
       CASE count(load_seq) OVER copies WHEN 0 THEN 'kept' WHEN count(*) OVER copies THEN 'inserted'
            ELSE 'updated' END AS outcome
FROM (SELECT * FROM current_readings UNION ALL BY NAME SELECT * FROM keyed_delivery)
WINDOW copies AS (PARTITION BY station_id, observed_at)
QUALIFY load_seq IS NOT DISTINCT FROM max(load_seq) OVER copies

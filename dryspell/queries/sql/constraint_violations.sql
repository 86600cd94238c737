-- Each rule of the silver layer that a bronze row breaks.
-- uses: dated_bronze_readings
SELECT load_seq, field_name, problem, bad_value
FROM dated_bronze_readings, LATERAL (VALUES
    ('region', 'missing', NULL, region IS NULL),
    ('state', 'missing', NULL, state IS NULL),
    ('station_name', 'missing', NULL, station_name IS NULL),
    ('station_code', 'missing', NULL, station_code IS NULL),
    ('latitude', 'missing', NULL, latitude IS NULL),
    ('longitude', 'missing', NULL, longitude IS NULL),
    ('altitude', 'missing', NULL, altitude IS NULL),
    ('founded', 'missing', NULL, founded IS NULL),
    ('obs_date', 'missing', NULL, obs_date IS NULL),
    ('obs_hour', 'missing', NULL, obs_hour IS NULL),
    ('founded', 'date', founded::VARCHAR, founded IS NOT NULL AND founded_on IS NULL),
    ('obs_date', 'date', obs_date::VARCHAR, obs_date IS NOT NULL AND day IS NULL),
    ('obs_hour', 'hour', obs_hour::VARCHAR, obs_hour IS NOT NULL AND time_of_day IS NULL),
    ('humidity_max', 'humidity', humidity_max::VARCHAR, humidity_max NOT BETWEEN 0 AND 100),
    ('humidity_min', 'humidity', humidity_min::VARCHAR, humidity_min NOT BETWEEN 0 AND 100),
    ('humidity', 'humidity', humidity::VARCHAR, humidity NOT BETWEEN 0 AND 100)
) AS rules (field_name, problem, bad_value, is_broken)
WHERE is_broken

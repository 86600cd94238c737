-- Runs of readings at most an hour apart in which temperature or unsaturated humidity keeps one value for three hours.
-- uses: current_readings
WITH marked AS (
    SELECT station_id, observed_at, field_name, value,
           (value = lag(value) OVER sensor AND observed_at <= lag(observed_at) OVER sensor + INTERVAL 1 HOUR)
               IS NOT TRUE AS starts
    FROM current_readings,
         LATERAL (VALUES ('temp_max', temp_max::DOUBLE), ('humidity', nullif(humidity, 100)))
             AS sensors (field_name, value)
    WINDOW sensor AS (PARTITION BY station_id, field_name ORDER BY observed_at)
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY station_id, field_name ORDER BY observed_at) AS run FROM marked
)
SELECT station_id, field_name, min(observed_at) AS started_at, max(observed_at) AS ended_at, count(*) AS readings,
       value AS stuck_value
FROM numbered
GROUP BY station_id, field_name, value, run
HAVING ended_at >= started_at + INTERVAL 3 HOUR

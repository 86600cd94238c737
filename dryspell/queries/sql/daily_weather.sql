-- Each station's daily heat, dryness and rain, with the last rain report of each clock hour.
-- uses: current_readings
WITH hours AS (
    SELECT station_id, date_trunc('hour', timezone('UTC', observed_at)) AS clock_hour,
           max(temp_max) AS temp_max, min(temp_min) AS temp_min, min(humidity) AS humidity,
           last(rain_mm ORDER BY observed_at) FILTER (rain_mm IS NOT NULL) AS rain_mm
    FROM current_readings
    GROUP BY ALL
)
SELECT station_id, clock_hour::DATE AS obs_date, max(temp_max) AS temp_max, min(temp_min) AS temp_min,
       min(humidity) AS humidity, sum(rain_mm)::DECIMAL(9, 2) AS rain_mm
FROM hours
GROUP BY ALL

-- Per known station and instant, the stored reading that was loaded last.
SELECT * EXCLUDE (reading_id)
FROM silver_readings
WHERE station_id IN (SELECT station_id FROM silver_stations)
QUALIFY reading_id = max(reading_id) OVER (PARTITION BY station_id, observed_at)

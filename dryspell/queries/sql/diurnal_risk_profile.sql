-- Weather and danger per region and hour of day.
-- uses: described_facts
WITH hourly AS (
    SELECT * FROM described_facts QUALIFY observed_at = max(observed_at) OVER (PARTITION BY station_id, clock_hour)
)
SELECT region, hour(clock_hour)::INTEGER AS hour_of_day, count(*) AS station_hours, avg(temp_max) AS mean_temp_max,
       avg(humidity) AS mean_humidity, avg(nesterov) AS mean_nesterov, avg(is_high::INTEGER) AS high_share
FROM hourly
GROUP BY ALL

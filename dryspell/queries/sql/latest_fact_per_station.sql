-- Every station with its newest fact.
-- uses: gold_facts
SELECT station_id, station_code, state, observed_at, rain_mm, temp_max, temp_min, humidity, nesterov, risk
FROM silver_stations LEFT JOIN gold_facts USING (station_id)
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY observed_at DESC) = 1

-- The facts summarised by station and class.
-- uses: described_facts
SELECT station_id, risk, station_name, count(*) AS facts, count(*) FILTER (rain_mm IS NULL) AS null_rain,
       min(observed_at) AS first_at, max(observed_at) AS last_at, max(nesterov) AS peak_nesterov
FROM described_facts
GROUP BY ALL

-- Each state's daily fire danger, with every station counting once.
-- uses: described_facts
WITH peaks AS (
    SELECT state, obs_date, station_id, max(nesterov) AS peak, max(severity) AS worst FROM described_facts GROUP BY ALL
)
SELECT state, obs_date, count(*) AS stations,
       count(*) FILTER (worst = 1) AS none_stations, count(*) FILTER (worst = 2) AS low_stations,
       count(*) FILTER (worst = 3) AS medium_stations, count(*) FILTER (worst = 4) AS high_stations,
       count(*) FILTER (worst = 5) AS extreme_stations, avg(peak) AS mean_peak, max(peak) AS max_peak
FROM peaks
GROUP BY ALL

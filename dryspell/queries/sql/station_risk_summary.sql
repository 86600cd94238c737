-- Per station code and class, its facts and its peak.
-- uses: described_facts
SELECT station_code, risk, count(*) AS readings, count(DISTINCT clock_hour) AS clock_hours,
       max(nesterov) AS peak_nesterov, first(observed_at ORDER BY nesterov DESC, observed_at) AS peak_at,
       count(*) / sum(count(*)) OVER (PARTITION BY station_code) AS share_of_station
FROM described_facts
GROUP BY station_code, risk

-- The five most endangered stations of each state and month.
-- uses: described_facts
WITH months AS (
    SELECT state, obs_month, station_id, station_name,
           count(DISTINCT clock_hour) FILTER (risk = 'Perigosíssimo') AS extreme_hours, max(nesterov) AS peak_nesterov
    FROM described_facts
    GROUP BY ALL
)
SELECT state, obs_month,
       (row_number() OVER (PARTITION BY state, obs_month
                           ORDER BY extreme_hours DESC, peak_nesterov DESC, station_id))::INTEGER AS danger_rank,
       station_id, station_name, extreme_hours, peak_nesterov
FROM months
WHERE extreme_hours > 0
QUALIFY danger_rank <= 5

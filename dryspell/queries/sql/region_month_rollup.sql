-- Fire danger by region, state and month, with subtotals and a grand total.
-- uses: described_facts
SELECT CASE grouping(region, state, obs_month) WHEN 0 THEN 'month' WHEN 1 THEN 'state' WHEN 3 THEN 'region'
            ELSE 'total' END AS grain,
       region, state, obs_month, count(*) AS facts, count(DISTINCT station_id) AS stations,
       count(*) FILTER (is_high) AS high_facts, avg(nesterov) AS mean_nesterov, max(temp_max) AS hottest,
       min(humidity) AS driest
FROM described_facts
GROUP BY ROLLUP (region, state, obs_month)
HAVING count(*) > 0

-- The facts that the messages append to gold, with the index that they start from.
-- uses: gold_facts, continued_facts
WITH seeds AS (SELECT station_id, arg_max(nesterov, observed_at) AS seed FROM gold_facts GROUP BY ALL)
SELECT station_id, observed_at, coalesce(seed, 0) AS seed_index, rain_mm, temp_max, temp_min, humidity, nesterov, risk
FROM continued_facts ANTI JOIN gold_facts USING (station_id, observed_at) LEFT JOIN seeds USING (station_id)

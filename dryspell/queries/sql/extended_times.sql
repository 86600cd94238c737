-- The stored times and those of all stored and received readings.
-- uses: accepted_messages
WITH unknown AS (
    SELECT timezone('UTC', observed_at)::DATE AS obs_date,
           strftime(timezone('UTC', observed_at), '%H:%M:%S') AS obs_hour
    FROM (SELECT observed_at FROM silver_readings UNION SELECT observed_at FROM accepted_messages)
    EXCEPT
    SELECT obs_date, obs_hour FROM silver_times
)
SELECT obs_date, obs_hour, min(time_id) AS stored_time_id, min(time_id) AS time_id FROM silver_times GROUP BY ALL
UNION ALL
SELECT *, NULL,
       (SELECT coalesce(max(time_id), 0) FROM silver_times) + row_number() OVER (ORDER BY obs_date, obs_hour)
FROM unknown

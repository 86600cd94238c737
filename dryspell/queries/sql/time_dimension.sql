-- The instants of the bronze delivery.
-- uses: silver_build
SELECT epoch_us(observed_at) AS time_id, observed_at, timezone('UTC', observed_at)::DATE AS obs_date,
       strftime(timezone('UTC', observed_at), '%H:%M:%S') AS obs_hour, count(*) AS stations
FROM silver_build
GROUP BY ALL

-- The outages in each station's record.
WITH pairs AS (
    SELECT station_id, lag(observed_at) OVER (PARTITION BY station_id ORDER BY observed_at) AS gap_start,
           observed_at AS gap_end
    FROM (SELECT DISTINCT station_id, observed_at FROM silver_readings)
)
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds,
       (ceil(epoch_us(gap_end) / 3600000000) - floor(epoch_us(gap_start) / 3600000000) - 1)::BIGINT AS missing_hours
FROM pairs
WHERE gap_end > gap_start + INTERVAL 1 HOUR

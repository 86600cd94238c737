-- The accepted messages, and whether each is late for its station.
-- uses: accepted_messages
SELECT *, coalesce(observed_at <= max(observed_at) OVER (
           PARTITION BY region, state, station_name, station_code, latitude, longitude, altitude, founded
           ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS is_late
FROM accepted_messages

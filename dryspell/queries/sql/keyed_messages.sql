-- The accepted messages with the lowest id of their station.
-- uses: stations_after_messages
SELECT station_id, accepted_messages.*
FROM accepted_messages
JOIN stations_after_messages USING (region, state, station_name, station_code, latitude, longitude, altitude, founded)
QUALIFY station_id = min(station_id) OVER (PARTITION BY msg_offset)

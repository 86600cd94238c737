-- The extended station dimension with the messages of each row.
-- uses: keyed_messages
SELECT *, (SELECT count(*) FROM keyed_messages AS m WHERE m.station_id = s.station_id) AS messages
FROM stations_after_messages AS s

-- The stored readings, and the messages that come after their station's last one.
-- uses: current_readings, readings_after_messages
SELECT * FROM current_readings
UNION ALL
SELECT * EXCLUDE (outcome) FROM readings_after_messages AS new
WHERE NOT EXISTS (SELECT * FROM (SELECT station_id, max(observed_at) AS last_at FROM current_readings GROUP BY ALL)
                  WHERE station_id = new.station_id AND last_at >= new.observed_at)

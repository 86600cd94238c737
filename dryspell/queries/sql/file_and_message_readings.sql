-- Per station and instant, the last message or else the winning file row.
-- uses: winning_file_readings, accepted_messages
SELECT * FROM (SELECT * FROM winning_file_readings UNION ALL BY NAME SELECT * FROM accepted_messages)
QUALIFY row_number() OVER (
    PARTITION BY region, state, station_name, station_code, latitude, longitude, altitude, founded, observed_at
    ORDER BY msg_offset DESC NULLS LAST) = 1

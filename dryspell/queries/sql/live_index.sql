-- Every accepted message with its index and class, unless it is late.
-- uses: on_time_index
SELECT msg_offset, station_code, observed_at, is_late, nesterov, risk
FROM timed_messages LEFT JOIN on_time_index USING (msg_offset, station_code, observed_at)

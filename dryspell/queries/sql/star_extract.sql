-- The facts with both dimensions, numbered by station code and time.
-- uses: described_facts
SELECT row_number() OVER (ORDER BY station_code, observed_at, station_id) AS row_no, station_id, observed_at,
       epoch_us(observed_at) AS time_id, rain_mm, temp_max, temp_min, humidity, nesterov, risk, obs_date,
       strftime(timezone('UTC', observed_at), '%H:%M:%S') AS obs_hour, state, station_name, station_code
FROM described_facts

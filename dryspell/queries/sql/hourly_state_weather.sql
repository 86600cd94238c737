-- Fire weather per state and clock hour, from the last message for each station and instant.
-- uses: accepted_messages
WITH current AS (
    SELECT * FROM accepted_messages
    QUALIFY row_number() OVER (
        PARTITION BY region, state, station_name, station_code, latitude, longitude, altitude, founded, observed_at
        ORDER BY msg_offset DESC) = 1
)
SELECT state, timezone('UTC', date_trunc('hour', timezone('UTC', observed_at))) AS hour_start, count(*) AS readings,
       count(DISTINCT (region, state, station_name, station_code, latitude, longitude, altitude, founded)) AS stations,
       max(temp_max) AS hottest, min(humidity) AS driest, avg(rain_mm) AS mean_rain_mm
FROM current
GROUP BY ALL

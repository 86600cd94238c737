-- All stored readings summarised by month and station.
SELECT date_trunc('month', timezone('UTC', observed_at))::DATE AS obs_month, station_id, state, station_code,
       count(*) AS readings, min(observed_at) AS first_at, max(observed_at) AS last_at,
       sum(rain_mm)::DECIMAL(18, 2) AS rain_total
FROM silver_readings LEFT JOIN silver_stations USING (station_id)
GROUP BY ALL

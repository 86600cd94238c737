-- How far the horizons differ from true hours at each station code.
-- uses: horizon_pairs
SELECT station_code, horizon, count(*) AS pairs, count(*) FILTER (hours = horizon) AS on_time,
       count(*) FILTER (hours > horizon) AS stretched, count(*) FILTER (hours < horizon) AS shortened,
       avg(hours) AS mean_hours, max(hours) AS max_hours
FROM horizon_pairs
GROUP BY ALL

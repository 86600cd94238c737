-- The versions of each station code and what changed between them.
WITH spans AS (
    SELECT station_id, min(observed_at) AS first_at, max(observed_at) AS last_at FROM silver_readings GROUP BY ALL
)
SELECT station_id, station_code, (row_number() OVER versions)::INTEGER AS version_no, first_at, last_at,
       CASE WHEN version_no > 1 THEN concat_ws(',',
           IF(region != lag(region) OVER versions, 'region', NULL),
           IF(state != lag(state) OVER versions, 'state', NULL),
           IF(station_name != lag(station_name) OVER versions, 'station_name', NULL),
           IF(latitude != lag(latitude) OVER versions, 'latitude', NULL),
           IF(longitude != lag(longitude) OVER versions, 'longitude', NULL),
           IF(altitude != lag(altitude) OVER versions, 'altitude', NULL),
           IF(founded != lag(founded) OVER versions, 'founded', NULL)) END AS changed_fields,
       coalesce(first_at <= lag(last_at) OVER versions, false) AS overlaps_previous
FROM silver_stations JOIN spans USING (station_id)
WINDOW versions AS (PARTITION BY station_code ORDER BY first_at, station_id)

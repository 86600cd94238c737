-- The fields of the submitted readings that are published, with numbers unrounded.
-- uses: request_values, request_verdicts
SELECT request_id,
       any_value(text) FILTER (field_name = 'region') AS region,
       any_value(text) FILTER (field_name = 'state') AS state,
       any_value(text) FILTER (field_name = 'station_name') AS station_name,
       any_value(text) FILTER (field_name = 'station_code') AS station_code,
       try_cast(any_value(text) FILTER (field_name = 'latitude') AS DOUBLE) AS latitude,
       try_cast(any_value(text) FILTER (field_name = 'longitude') AS DOUBLE) AS longitude,
       try_cast(any_value(text) FILTER (field_name = 'altitude') AS DOUBLE) AS altitude,
       any_value(text) FILTER (field_name = 'founded') AS founded,
       any_value(text) FILTER (field_name = 'obs_date') AS obs_date,
       any_value(text) FILTER (field_name = 'obs_hour') AS obs_hour,
       try_cast(any_value(text) FILTER (field_name = 'rain_mm') AS DOUBLE) AS rain_mm,
       try_cast(any_value(text) FILTER (field_name = 'pressure_mb') AS DOUBLE) AS pressure_mb,
       try_cast(any_value(text) FILTER (field_name = 'pressure_max_mb') AS DOUBLE) AS pressure_max_mb,
       try_cast(any_value(text) FILTER (field_name = 'pressure_min_mb') AS DOUBLE) AS pressure_min_mb,
       try_cast(any_value(text) FILTER (field_name = 'radiation_kj_m2') AS DOUBLE) AS radiation_kj_m2,
       try_cast(any_value(text) FILTER (field_name = 'temp_air') AS DOUBLE) AS temp_air,
       try_cast(any_value(text) FILTER (field_name = 'dew_point') AS DOUBLE) AS dew_point,
       try_cast(any_value(text) FILTER (field_name = 'temp_max') AS DOUBLE) AS temp_max,
       try_cast(any_value(text) FILTER (field_name = 'temp_min') AS DOUBLE) AS temp_min,
       try_cast(any_value(text) FILTER (field_name = 'dew_point_max') AS DOUBLE) AS dew_point_max,
       try_cast(any_value(text) FILTER (field_name = 'dew_point_min') AS DOUBLE) AS dew_point_min,
       try_cast(any_value(text) FILTER (field_name = 'humidity_max') AS INTEGER) AS humidity_max,
       try_cast(any_value(text) FILTER (field_name = 'humidity_min') AS INTEGER) AS humidity_min,
       try_cast(any_value(text) FILTER (field_name = 'humidity') AS INTEGER) AS humidity,
       try_cast(any_value(text) FILTER (field_name = 'wind_direction_deg') AS INTEGER) AS wind_direction_deg,
       try_cast(any_value(text) FILTER (field_name = 'wind_gust_ms') AS DOUBLE) AS wind_gust_ms,
       try_cast(any_value(text) FILTER (field_name = 'wind_speed_ms') AS DOUBLE) AS wind_speed_ms
FROM request_values JOIN request_verdicts USING (request_id)
WHERE is_valid
GROUP BY ALL

-- Every full reading line with its file's station and status, whether or not the file loads.
-- uses: file_cells, file_preambles, file_load_report
WITH lines AS (
    SELECT file_path, line_no,
           any_value(text) FILTER (field_name = 'obs_date') AS obs_date,
           any_value(text) FILTER (field_name = 'obs_hour') AS obs_hour,
           try_cast(any_value(text) FILTER (field_name = 'rain_mm') AS DECIMAL(5, 2)) AS rain_mm,
           try_cast(any_value(text) FILTER (field_name = 'pressure_mb') AS DECIMAL(6, 2)) AS pressure_mb,
           try_cast(any_value(text) FILTER (field_name = 'pressure_max_mb') AS DECIMAL(6, 2)) AS pressure_max_mb,
           try_cast(any_value(text) FILTER (field_name = 'pressure_min_mb') AS DECIMAL(6, 2)) AS pressure_min_mb,
           try_cast(any_value(text) FILTER (field_name = 'radiation_kj_m2') AS DECIMAL(7, 2)) AS radiation_kj_m2,
           try_cast(any_value(text) FILTER (field_name = 'temp_air') AS DECIMAL(5, 2)) AS temp_air,
           try_cast(any_value(text) FILTER (field_name = 'dew_point') AS DECIMAL(5, 2)) AS dew_point,
           try_cast(any_value(text) FILTER (field_name = 'temp_max') AS DECIMAL(5, 2)) AS temp_max,
           try_cast(any_value(text) FILTER (field_name = 'temp_min') AS DECIMAL(5, 2)) AS temp_min,
           try_cast(any_value(text) FILTER (field_name = 'dew_point_max') AS DECIMAL(5, 2)) AS dew_point_max,
           try_cast(any_value(text) FILTER (field_name = 'dew_point_min') AS DECIMAL(5, 2)) AS dew_point_min,
           try_cast(any_value(text) FILTER (field_name = 'humidity_max') AS INTEGER) AS humidity_max,
           try_cast(any_value(text) FILTER (field_name = 'humidity_min') AS INTEGER) AS humidity_min,
           try_cast(any_value(text) FILTER (field_name = 'humidity') AS INTEGER) AS humidity,
           try_cast(any_value(text) FILTER (field_name = 'wind_direction_deg') AS INTEGER) AS wind_direction_deg,
           try_cast(any_value(text) FILTER (field_name = 'wind_gust_ms') AS DECIMAL(5, 2)) AS wind_gust_ms,
           try_cast(any_value(text) FILTER (field_name = 'wind_speed_ms') AS DECIMAL(5, 2)) AS wind_speed_ms
    FROM file_cells
    WHERE line_no > 9
    GROUP BY ALL
)
SELECT file_path, line_no, file_preambles.* EXCLUDE (file_path), lines.* EXCLUDE (file_path, line_no), status
FROM lines JOIN file_preambles USING (file_path) JOIN file_load_report USING (file_path)

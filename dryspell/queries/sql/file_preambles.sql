-- The station that each file describes.
-- uses: file_cells
SELECT file_path,
       any_value(text) FILTER (field_name = 'region') AS region,
       any_value(text) FILTER (field_name = 'state') AS state,
       any_value(text) FILTER (field_name = 'station_name') AS station_name,
       any_value(text) FILTER (field_name = 'station_code') AS station_code,
       try_cast(any_value(text) FILTER (field_name = 'latitude') AS DECIMAL(9, 6)) AS latitude,
       try_cast(any_value(text) FILTER (field_name = 'longitude') AS DECIMAL(9, 6)) AS longitude,
       try_cast(any_value(text) FILTER (field_name = 'altitude') AS DECIMAL(9, 2)) AS altitude,
       any_value(text) FILTER (field_name = 'founded') AS founded
FROM file_cells
WHERE line_no <= 8
GROUP BY ALL

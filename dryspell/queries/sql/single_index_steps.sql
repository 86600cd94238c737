-- One step of the index for every stored reading, from three starting values.
WITH stepped AS (
    SELECT reading_id, previous, temp_max::DOUBLE AS t,
           CASE WHEN t > -237.3 AND humidity IS NOT NULL AND rain_mm <= 10
                THEN least(10000, greatest(0,
                    CASE WHEN rain_mm <= 2 THEN 1 WHEN rain_mm <= 5 THEN 0.5 WHEN rain_mm <= 8 THEN 0.25 ELSE 0.1 END
                    * previous + 6.11 * pow(10, 7.5 * t / (237.3 + t)) * (1 - humidity / 100) * t))
                ELSE 0 END AS x,
           t > -237.3 AND humidity IS NOT NULL AND rain_mm IS NOT NULL AS is_usable
    FROM silver_readings, unnest([0::DOUBLE, 1000, 10000]) AS starts (previous)
)
SELECT reading_id,
       any_value(x) FILTER (is_usable AND previous = 0) AS from_0,
       any_value(x) FILTER (is_usable AND previous = 1000) AS from_1000,
       any_value(x) FILTER (is_usable AND previous = 10000) AS from_10000
FROM stepped
GROUP BY ALL

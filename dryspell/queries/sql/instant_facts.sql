-- The archived form of the facts, in which the index does not accumulate.
-- uses: current_readings
WITH indexed AS (
    SELECT *, temp_max::DOUBLE AS t,
           CASE WHEN humidity IS NULL OR t <= -237.3 THEN NULL WHEN rain_mm > 10 THEN 0
                ELSE 6.11 * pow(10, 7.5 * t / (237.3 + t)) * (1 - humidity / 100) * t END AS x
    FROM current_readings
    WHERE rain_mm IS NOT NULL AND temp_max IS NOT NULL AND temp_min IS NOT NULL
)
SELECT station_id, observed_at, rain_mm, temp_max, temp_min, humidity, round(x, 4) + 0 AS nesterov,
       CASE WHEN x > 4000 THEN 'Perigosíssimo' WHEN x > 1000 THEN 'Grande'
            WHEN x > 500 THEN 'Médio' WHEN x > 300 THEN 'Fraco' ELSE 'Nenhum' END AS risk
FROM indexed

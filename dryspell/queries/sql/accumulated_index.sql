-- The current readings with the index, advanced one reading at a time per station.
-- uses: current_readings
WITH RECURSIVE steps AS MATERIALIZED (
    SELECT *, temp_max::DOUBLE AS t,
           dense_rank() OVER (ORDER BY station_id) AS series,
           row_number() OVER (
               PARTITION BY station_id
               ORDER BY observed_at) AS n
    FROM current_readings
), scan (series, n, x) AS (
    SELECT DISTINCT series, 0::BIGINT, 0::DOUBLE FROM steps
    UNION ALL
    SELECT steps.series, steps.n,
           CASE WHEN t > -237.3 AND humidity IS NOT NULL AND rain_mm <= 10
                THEN least(10000, greatest(0,
                    CASE WHEN rain_mm <= 2 THEN 1 WHEN rain_mm <= 5 THEN 0.5 WHEN rain_mm <= 8 THEN 0.25 ELSE 0.1 END
                    * x + 6.11 * pow(10, 7.5 * t / (237.3 + t)) * (1 - humidity / 100) * t))
                ELSE 0 END
    FROM scan JOIN steps ON steps.series = scan.series AND steps.n = scan.n + 1
)
SELECT station_id, observed_at,
       rain_mm, temp_max, temp_min, humidity, round(x, 4) AS nesterov,
       CASE WHEN x > 4000 THEN 'Perigosíssimo' WHEN x > 1000 THEN 'Grande'
            WHEN x > 500 THEN 'Médio' WHEN x > 300 THEN 'Fraco' ELSE 'Nenhum' END AS risk,
       x AS index_state
FROM steps JOIN scan USING (series, n)

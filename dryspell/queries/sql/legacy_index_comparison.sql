-- Every fact's index next to the one that the archived rules accumulate.
-- uses: gold_facts
WITH RECURSIVE steps AS MATERIALIZED (
    SELECT *, temp_max::DOUBLE AS t, row_number() OVER (PARTITION BY station_id ORDER BY observed_at) AS n
    FROM gold_facts
), scan (station_id, n, y) AS (
    SELECT DISTINCT station_id, 0::BIGINT, 0::DOUBLE FROM steps
    UNION ALL
    SELECT steps.station_id, steps.n,
           CASE WHEN (t > -237.3 AND humidity IS NOT NULL AND rain_mm IS NOT NULL) IS NOT TRUE THEN NULL
                WHEN rain_mm > 10 THEN 0
                ELSE CASE WHEN rain_mm <= 2 THEN 1 WHEN rain_mm <= 5 THEN 0.75 WHEN rain_mm <= 8 THEN 0.5 ELSE 0 END
                     * coalesce(y, 0) + 6.11 * pow(10, 7.5 * t / (237.3 + t)) * (1 - humidity / 100) * t END
    FROM scan JOIN steps ON steps.station_id = scan.station_id AND steps.n = scan.n + 1
)
SELECT station_id, observed_at, nesterov, risk, y AS legacy_nesterov,
       CASE WHEN y > 4000 THEN 'Perigosíssimo' WHEN y > 1000 THEN 'Grande'
            WHEN y > 500 THEN 'Médio' WHEN y > 300 THEN 'Fraco' ELSE 'Nenhum' END AS legacy_risk,
       risk != legacy_risk AS class_changed
FROM steps JOIN scan USING (station_id, n)

-- The current forecasts on a one-degree grid.
-- uses: merged_forecasts
WITH stated AS (
    SELECT *, list_position(['Nenhum', 'Fraco', 'Médio', 'Grande', 'Perigosíssimo'], risk) AS severity
    FROM merged_forecasts, LATERAL (VALUES (1, risk_1h), (6, risk_6h), (12, risk_12h)) AS horizons (horizon, risk)
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
)
SELECT floor(latitude)::INTEGER AS cell_lat, floor(longitude)::INTEGER AS cell_lon, horizon, count(*) AS stations,
       count(severity) AS known_stations, count(*) FILTER (severity >= 4) AS high_stations,
       arg_max(risk, severity) AS worst_risk
FROM stated
GROUP BY ALL

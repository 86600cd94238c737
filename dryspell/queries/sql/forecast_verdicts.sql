-- Each logged forecast against the index that its station reports that many hours later.
WITH counted AS (
    SELECT * FROM forecast_replies
    QUALIFY row_number() OVER (PARTITION BY region, state, station_name, observed_at ORDER BY reply_id) = 1
), stated AS (
    SELECT reply_id, region, state, station_name, horizon, forecast_risk, observed_at + to_hours(horizon) AS observed_at
    FROM counted, LATERAL (VALUES (1, risk_1h), (6, risk_6h), (12, risk_12h)) AS horizons (horizon, forecast_risk)
    WHERE forecast_risk IN ('Nenhum', 'Fraco', 'Médio', 'Grande', 'Perigosíssimo')
)
SELECT stated.reply_id, horizon, counted.reply_id AS outcome_reply_id, forecast_risk,
       CASE WHEN nesterov > 4000 THEN 'Perigosíssimo' WHEN nesterov > 1000 THEN 'Grande'
            WHEN nesterov > 500 THEN 'Médio' WHEN nesterov > 300 THEN 'Fraco' ELSE 'Nenhum' END AS observed_risk,
       forecast_risk = observed_risk AS is_right
FROM stated JOIN counted USING (region, state, station_name, observed_at)
WHERE nesterov IS NOT NULL

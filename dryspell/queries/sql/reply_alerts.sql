-- One alert per logged forecast of high or extreme risk in one hour.
SELECT DISTINCT reply_id, 'alerts@example.invalid' AS recipient, risk_1h AS severity,
       state, station_name, observed_at, nesterov,
       'Fire risk ' || risk_1h || ' expected within the hour at ' || station_name AS subject,
       concat_ws(chr(10),
                 'Station: ' || station_name || ' (' || state || ')',
                 strftime(timezone('UTC', observed_at), 'Observed: %Y-%m-%d %H:%M:%S UTC'),
                 'Nesterov index: ' || nesterov::DECIMAL(10, 4),
                 'Risk in 1 h: ' || risk_1h, 'Risk in 6 h: ' || risk_6h, 'Risk in 12 h: ' || risk_12h) AS body
FROM forecast_replies
WHERE risk_1h IN ('Grande', 'Perigosíssimo')

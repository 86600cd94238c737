-- The current-forecast table once the logged replies are merged in.
SELECT region, state, station_name,
       first(latitude ORDER BY reply_id NULLS FIRST) AS latitude,
       first(longitude ORDER BY reply_id NULLS FIRST) AS longitude,
       first(altitude ORDER BY reply_id NULLS FIRST) AS altitude,
       last(nesterov ORDER BY reply_id NULLS FIRST) AS nesterov,
       last(risk_1h ORDER BY reply_id NULLS FIRST) AS risk_1h,
       last(risk_6h ORDER BY reply_id NULLS FIRST) AS risk_6h,
       last(risk_12h ORDER BY reply_id NULLS FIRST) AS risk_12h,
       CASE count(reply_id) WHEN 0 THEN 'kept' WHEN count(*) THEN 'inserted' ELSE 'updated' END AS outcome
FROM (SELECT * FROM station_forecasts UNION ALL BY NAME SELECT * FROM forecast_replies)
GROUP BY ALL

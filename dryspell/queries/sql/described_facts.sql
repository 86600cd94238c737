-- The gold facts with their station, calendar and severity.
-- uses: accumulated_index
SELECT *,
       timezone('UTC', observed_at)::DATE AS obs_date,
       date_trunc('month', timezone('UTC', observed_at))::DATE AS obs_month,
       date_trunc('hour', timezone('UTC', observed_at)) AS clock_hour,
       list_position(['Nenhum', 'Fraco', 'Médio', 'Grande', 'Perigosíssimo'], risk) AS severity,
       risk IN ('Grande', 'Perigosíssimo') AS is_high
FROM accumulated_index JOIN silver_stations USING (station_id)

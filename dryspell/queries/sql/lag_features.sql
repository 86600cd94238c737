-- Every fact's inputs with their earlier values.
-- uses: fact_features
SELECT station_id, observed_at, station_code, rain_mm, temp_max, temp_min, humidity, nesterov, COLUMNS('_lag_')
FROM fact_features

-- Every fact's rolling means and deviations.
-- uses: fact_features
SELECT station_id, observed_at, station_code, COLUMNS('_mean_|_std_') FROM fact_features

-- The facts that have all features and all targets.
-- uses: fact_features, lead_targets
SELECT *
FROM (SELECT fact_features.*, risk_t1h, risk_t6h, risk_t12h
      FROM fact_features JOIN lead_targets USING (station_id, observed_at))
WHERE COLUMNS(*) IS NOT NULL

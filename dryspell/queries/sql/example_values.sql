-- The examples with one row per feature.
-- uses: training_set, feature_names
SELECT *
FROM (UNPIVOT training_set ON COLUMNS('^(?:rain_mm|temp_|humidity|nesterov)') INTO NAME feature_name VALUE value)
JOIN feature_names USING (feature_name)

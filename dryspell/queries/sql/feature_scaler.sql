-- The standardisation of each feature over all examples.
-- uses: example_values
SELECT feature_no, feature_name, count(*) AS examples, avg(value) AS scaler_mean,
       IF(min(value) = max(value), 1, stddev_pop(value)) AS scaler_scale,
       (min(value) - scaler_mean) / scaler_scale AS scaled_min, (max(value) - scaler_mean) / scaler_scale AS scaled_max
FROM example_values
GROUP BY feature_no, feature_name

-- Per month, how far each feature is from what the newest model's scaler expects.
-- uses: example_values
SELECT date_trunc('month', timezone('UTC', observed_at))::DATE AS obs_month, feature_name, count(*) AS examples,
       avg(z) AS scaled_mean, IF(min(z) = max(z), 0, stddev_pop(z)) AS scaled_std,
       count(*) FILTER (abs(z) > 3) AS outliers
FROM (SELECT *, (value - mean) / scale AS z FROM example_values)
GROUP BY ALL

-- Every gold fact with its 40 features.
-- uses: described_facts
SELECT station_id, observed_at, station_code,
       rain_mm::DOUBLE AS rain_mm, temp_max::DOUBLE AS temp_max, temp_min::DOUBLE AS temp_min,
       humidity::DOUBLE AS humidity, nesterov::DOUBLE AS nesterov,
       lag(rain_mm::DOUBLE, 1) OVER series AS rain_mm_lag_1,
       lag(temp_max::DOUBLE, 1) OVER series AS temp_max_lag_1,
       lag(temp_min::DOUBLE, 1) OVER series AS temp_min_lag_1,
       lag(humidity::DOUBLE, 1) OVER series AS humidity_lag_1,
       lag(nesterov::DOUBLE, 1) OVER series AS nesterov_lag_1,
       lag(rain_mm::DOUBLE, 3) OVER series AS rain_mm_lag_3,
       lag(temp_max::DOUBLE, 3) OVER series AS temp_max_lag_3,
       lag(temp_min::DOUBLE, 3) OVER series AS temp_min_lag_3,
       lag(humidity::DOUBLE, 3) OVER series AS humidity_lag_3,
       lag(nesterov::DOUBLE, 3) OVER series AS nesterov_lag_3,
       lag(rain_mm::DOUBLE, 6) OVER series AS rain_mm_lag_6,
       lag(temp_max::DOUBLE, 6) OVER series AS temp_max_lag_6,
       lag(temp_min::DOUBLE, 6) OVER series AS temp_min_lag_6,
       lag(humidity::DOUBLE, 6) OVER series AS humidity_lag_6,
       lag(nesterov::DOUBLE, 6) OVER series AS nesterov_lag_6,
       CASE count(rain_mm) OVER last_3 WHEN 3 THEN avg(rain_mm::DOUBLE) OVER last_3 END AS rain_mm_mean_3h,
       CASE count(rain_mm) OVER last_3 WHEN 3 THEN stddev_samp(rain_mm) OVER last_3 END AS rain_mm_std_3h,
       CASE count(temp_max) OVER last_3 WHEN 3 THEN avg(temp_max::DOUBLE) OVER last_3 END AS temp_max_mean_3h,
       CASE count(temp_max) OVER last_3 WHEN 3 THEN stddev_samp(temp_max) OVER last_3 END AS temp_max_std_3h,
       CASE count(temp_min) OVER last_3 WHEN 3 THEN avg(temp_min::DOUBLE) OVER last_3 END AS temp_min_mean_3h,
       CASE count(temp_min) OVER last_3 WHEN 3 THEN stddev_samp(temp_min) OVER last_3 END AS temp_min_std_3h,
       CASE count(humidity) OVER last_3 WHEN 3 THEN avg(humidity::DOUBLE) OVER last_3 END AS humidity_mean_3h,
       CASE count(humidity) OVER last_3 WHEN 3 THEN stddev_samp(humidity) OVER last_3 END AS humidity_std_3h,
       CASE count(nesterov) OVER last_3 WHEN 3 THEN avg(nesterov::DOUBLE) OVER last_3 END AS nesterov_mean_3h,
       CASE count(nesterov) OVER last_3 WHEN 3 THEN stddev_samp(nesterov) OVER last_3 END AS nesterov_std_3h,
       CASE count(rain_mm) OVER last_6 WHEN 6 THEN avg(rain_mm::DOUBLE) OVER last_6 END AS rain_mm_mean_6h,
       CASE count(rain_mm) OVER last_6 WHEN 6 THEN stddev_samp(rain_mm) OVER last_6 END AS rain_mm_std_6h,
       CASE count(temp_max) OVER last_6 WHEN 6 THEN avg(temp_max::DOUBLE) OVER last_6 END AS temp_max_mean_6h,
       CASE count(temp_max) OVER last_6 WHEN 6 THEN stddev_samp(temp_max) OVER last_6 END AS temp_max_std_6h,
       CASE count(temp_min) OVER last_6 WHEN 6 THEN avg(temp_min::DOUBLE) OVER last_6 END AS temp_min_mean_6h,
       CASE count(temp_min) OVER last_6 WHEN 6 THEN stddev_samp(temp_min) OVER last_6 END AS temp_min_std_6h,
       CASE count(humidity) OVER last_6 WHEN 6 THEN avg(humidity::DOUBLE) OVER last_6 END AS humidity_mean_6h,
       CASE count(humidity) OVER last_6 WHEN 6 THEN stddev_samp(humidity) OVER last_6 END AS humidity_std_6h,
       CASE count(nesterov) OVER last_6 WHEN 6 THEN avg(nesterov::DOUBLE) OVER last_6 END AS nesterov_mean_6h,
       CASE count(nesterov) OVER last_6 WHEN 6 THEN stddev_samp(nesterov) OVER last_6 END AS nesterov_std_6h
FROM described_facts
WINDOW series AS (PARTITION BY station_code ORDER BY observed_at, station_id),
       last_3 AS (series ROWS 2 PRECEDING),
       last_6 AS (series ROWS 5 PRECEDING)

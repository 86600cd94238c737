-- The features of every station code's newest fact, scaled for the newest model.
-- uses: fact_features
SELECT station_code, station_id, observed_at, list_count([*COLUMNS('_lag_|_mean_|_std_')]) = 35 AS is_complete,
       (rain_mm - scaler_mean[1]) / scaler_scale[1] AS rain_mm,
       (temp_max - scaler_mean[2]) / scaler_scale[2] AS temp_max,
       (temp_min - scaler_mean[3]) / scaler_scale[3] AS temp_min,
       (humidity - scaler_mean[4]) / scaler_scale[4] AS humidity,
       (nesterov - scaler_mean[5]) / scaler_scale[5] AS nesterov,
       (rain_mm_lag_1 - scaler_mean[6]) / scaler_scale[6] AS rain_mm_lag_1,
       (temp_max_lag_1 - scaler_mean[7]) / scaler_scale[7] AS temp_max_lag_1,
       (temp_min_lag_1 - scaler_mean[8]) / scaler_scale[8] AS temp_min_lag_1,
       (humidity_lag_1 - scaler_mean[9]) / scaler_scale[9] AS humidity_lag_1,
       (nesterov_lag_1 - scaler_mean[10]) / scaler_scale[10] AS nesterov_lag_1,
       (rain_mm_lag_3 - scaler_mean[11]) / scaler_scale[11] AS rain_mm_lag_3,
       (temp_max_lag_3 - scaler_mean[12]) / scaler_scale[12] AS temp_max_lag_3,
       (temp_min_lag_3 - scaler_mean[13]) / scaler_scale[13] AS temp_min_lag_3,
       (humidity_lag_3 - scaler_mean[14]) / scaler_scale[14] AS humidity_lag_3,
       (nesterov_lag_3 - scaler_mean[15]) / scaler_scale[15] AS nesterov_lag_3,
       (rain_mm_lag_6 - scaler_mean[16]) / scaler_scale[16] AS rain_mm_lag_6,
       (temp_max_lag_6 - scaler_mean[17]) / scaler_scale[17] AS temp_max_lag_6,
       (temp_min_lag_6 - scaler_mean[18]) / scaler_scale[18] AS temp_min_lag_6,
       (humidity_lag_6 - scaler_mean[19]) / scaler_scale[19] AS humidity_lag_6,
       (nesterov_lag_6 - scaler_mean[20]) / scaler_scale[20] AS nesterov_lag_6,
       (rain_mm_mean_3h - scaler_mean[21]) / scaler_scale[21] AS rain_mm_mean_3h,
       (rain_mm_std_3h - scaler_mean[22]) / scaler_scale[22] AS rain_mm_std_3h,
       (temp_max_mean_3h - scaler_mean[23]) / scaler_scale[23] AS temp_max_mean_3h,
       (temp_max_std_3h - scaler_mean[24]) / scaler_scale[24] AS temp_max_std_3h,
       (temp_min_mean_3h - scaler_mean[25]) / scaler_scale[25] AS temp_min_mean_3h,
       (temp_min_std_3h - scaler_mean[26]) / scaler_scale[26] AS temp_min_std_3h,
       (humidity_mean_3h - scaler_mean[27]) / scaler_scale[27] AS humidity_mean_3h,
       (humidity_std_3h - scaler_mean[28]) / scaler_scale[28] AS humidity_std_3h,
       (nesterov_mean_3h - scaler_mean[29]) / scaler_scale[29] AS nesterov_mean_3h,
       (nesterov_std_3h - scaler_mean[30]) / scaler_scale[30] AS nesterov_std_3h,
       (rain_mm_mean_6h - scaler_mean[31]) / scaler_scale[31] AS rain_mm_mean_6h,
       (rain_mm_std_6h - scaler_mean[32]) / scaler_scale[32] AS rain_mm_std_6h,
       (temp_max_mean_6h - scaler_mean[33]) / scaler_scale[33] AS temp_max_mean_6h,
       (temp_max_std_6h - scaler_mean[34]) / scaler_scale[34] AS temp_max_std_6h,
       (temp_min_mean_6h - scaler_mean[35]) / scaler_scale[35] AS temp_min_mean_6h,
       (temp_min_std_6h - scaler_mean[36]) / scaler_scale[36] AS temp_min_std_6h,
       (humidity_mean_6h - scaler_mean[37]) / scaler_scale[37] AS humidity_mean_6h,
       (humidity_std_6h - scaler_mean[38]) / scaler_scale[38] AS humidity_std_6h,
       (nesterov_mean_6h - scaler_mean[39]) / scaler_scale[39] AS nesterov_mean_6h,
       (nesterov_std_6h - scaler_mean[40]) / scaler_scale[40] AS nesterov_std_6h
FROM fact_features, model_versions
WHERE model_version = (SELECT max(model_version) FROM model_versions)
QUALIFY row_number() OVER (PARTITION BY station_code ORDER BY observed_at DESC, station_id DESC) = 1

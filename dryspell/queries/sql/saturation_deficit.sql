-- Vapour pressures, deficit and index increment of every stored reading.
SELECT reading_id,
       CASE WHEN t > -237.3 THEN 6.11 * pow(10, 7.5 * t / (237.3 + t)) END AS saturation_hpa,
       saturation_hpa * (humidity / 100) AS vapour_hpa,
       saturation_hpa - vapour_hpa AS deficit_hpa,
       deficit_hpa * t AS index_increment
FROM (SELECT *, temp_max::DOUBLE AS t FROM silver_readings)

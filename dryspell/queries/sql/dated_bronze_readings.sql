-- The bronze delivery with its dates and hours parsed.
SELECT *,
       CASE WHEN founded SIMILAR TO '\d\d?/\d\d?/\d\d' THEN try_strptime(founded, '%d/%m/%y')
            WHEN founded SIMILAR TO '\d\d?/\d\d?/\d{4}' THEN try_strptime(founded, '%d/%m/%Y')
            WHEN founded SIMILAR TO '\d{4}/\d\d?/\d\d?' THEN try_strptime(founded, '%Y/%m/%d')
       END::DATE AS founded_on,
       CASE WHEN obs_date SIMILAR TO '\d\d?/\d\d?/\d\d' THEN try_strptime(obs_date, '%d/%m/%y')
            WHEN obs_date SIMILAR TO '\d\d?/\d\d?/\d{4}' THEN try_strptime(obs_date, '%d/%m/%Y')
            WHEN obs_date SIMILAR TO '\d{4}/\d\d?/\d\d?' THEN try_strptime(obs_date, '%Y/%m/%d')
       END::DATE AS day,
       CASE WHEN hour SIMILAR TO '([01]\d|2[0-3])[0-5]\d' THEN strptime(hour, '%H%M')::TIME
            WHEN hour SIMILAR TO '([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?' THEN hour::TIME END AS time_of_day,
       timezone('UTC', day + time_of_day) AS observed_at,
       (least(humidity, humidity_max, humidity_min) < 0 OR greatest(humidity, humidity_max, humidity_min) > 100)
           IS NOT TRUE AS humidities_fit
FROM (SELECT *, trim(replace(obs_hour, ' UTC', ''), ' ') AS hour FROM bronze_readings)

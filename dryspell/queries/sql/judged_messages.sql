-- The messages with the first reason to reject each, if any.
-- uses: message_fields
WITH dated AS (
    SELECT *,
           CASE WHEN founded SIMILAR TO '\d\d?/\d\d?/\d\d' THEN try_strptime(founded, '%d/%m/%y')
                WHEN founded SIMILAR TO '\d\d?/\d\d?/\d{4}' THEN try_strptime(founded, '%d/%m/%Y')
                WHEN founded SIMILAR TO '\d{4}/\d\d?/\d\d?' THEN try_strptime(founded, '%Y/%m/%d')
           END::DATE AS founded_on,
           CASE WHEN obs_date SIMILAR TO '\d\d?/\d\d?/\d\d' THEN try_strptime(obs_date, '%d/%m/%y')
                WHEN obs_date SIMILAR TO '\d\d?/\d\d?/\d{4}' THEN try_strptime(obs_date, '%d/%m/%Y')
                WHEN obs_date SIMILAR TO '\d{4}/\d\d?/\d\d?' THEN try_strptime(obs_date, '%Y/%m/%d')
           END::DATE AS day,
           CASE WHEN hour SIMILAR TO '([01]\d|2[0-3])[0-5]\d' THEN strptime(hour, '%H%M')::TIME END AS time_of_day,
           timezone('UTC', day + time_of_day) AS observed_at,
           (least(humidity, humidity_max, humidity_min) < 0 OR greatest(humidity, humidity_max, humidity_min) > 100)
               IS NOT TRUE AS humidities_fit
    FROM (SELECT *, trim(replace(obs_hour, ' UTC', ''), ' ') AS hour FROM message_fields)
)
SELECT *,
       CASE WHEN (CASE WHEN json_valid(payload) THEN json_type(payload) END) IS DISTINCT FROM 'OBJECT'
                THEN 'malformed'
            WHEN is_mistyped THEN 'type'
            WHEN region || state || station_name || station_code || founded || obs_date || obs_hour IS NULL
                OR latitude + longitude + altitude IS NULL THEN 'missing'
            WHEN founded_on IS NULL OR day IS NULL THEN 'date'
            WHEN time_of_day IS NULL THEN 'hour'
            WHEN NOT humidities_fit THEN 'humidity' END AS reason
FROM dated

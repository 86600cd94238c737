-- Each file's station and period, and the other files of its code that overlap it.
-- uses: file_preambles, file_load_report, dated_file_readings
WITH periods AS (
    SELECT file_path, min(observed_at) AS first_at, max(observed_at) AS last_at FROM dated_file_readings GROUP BY ALL
), listed AS (
    SELECT file_preambles.*, first_at, last_at
    FROM file_preambles JOIN file_load_report USING (file_path) LEFT JOIN periods USING (file_path)
    WHERE status != 'bad_preamble'
)
SELECT * REPLACE (
       CASE WHEN founded SIMILAR TO '\d\d?/\d\d?/\d\d' THEN try_strptime(founded, '%d/%m/%y')
            WHEN founded SIMILAR TO '\d\d?/\d\d?/\d{4}' THEN try_strptime(founded, '%d/%m/%Y')
            WHEN founded SIMILAR TO '\d{4}/\d\d?/\d\d?' THEN try_strptime(founded, '%Y/%m/%d') END::DATE AS founded),
       (SELECT count(*) FROM listed AS other
        WHERE other.station_code = listed.station_code AND other.file_path != listed.file_path
          AND other.first_at <= listed.last_at AND other.last_at >= listed.first_at) AS overlapping_files
FROM listed

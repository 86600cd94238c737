-- The readings of all files that load.
-- uses: file_readings
SELECT * EXCLUDE (status) FROM file_readings WHERE status = 'loaded'

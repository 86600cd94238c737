-- What became of each file's bronze rows.
-- uses: file_load_report, valid_file_readings, winning_file_readings
WITH counted AS (
    SELECT file_path, loaded_rows AS bronze_rows,
           (SELECT count(*) FROM valid_file_readings AS v WHERE v.file_path = report.file_path) AS valid_rows,
           (SELECT count(*) FROM winning_file_readings AS w WHERE w.file_path = report.file_path) AS gold_rows
    FROM file_load_report AS report
    WHERE loaded_rows > 0
)
SELECT file_path, bronze_rows, bronze_rows - valid_rows AS invalid_rows, valid_rows - gold_rows AS superseded_rows,
       gold_rows
FROM counted

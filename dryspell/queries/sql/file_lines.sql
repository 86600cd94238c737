-- Every line of every .csv object, split into unquoted cells.
WITH decoded AS (
    SELECT file_path, ('"' || replace(file_bytes::VARCHAR, '\x', '\u00') || '"')::JSON ->> '$' AS content
    FROM station_files
    WHERE lower(file_path) LIKE '%.csv' AND octet_length(file_bytes) > 0
), split AS (
    SELECT file_path, regexp_split_to_array(regexp_replace(content, '\r?\n$', ''), '\r?\n') AS lines FROM decoded
)
SELECT file_path, line_no::INTEGER AS line_no,
       list_transform(regexp_extract_all(';' || line, ';("(?:[^"]|"")*"|[^;]*)', 1),
                      lambda cell: IF(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell)) AS cells
FROM (SELECT file_path, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM split)

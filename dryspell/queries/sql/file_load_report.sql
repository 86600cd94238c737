-- What the bronze load does with every object in the bucket.
-- uses: file_lines, file_cells
WITH counted AS (
    SELECT file_path, count(*) AS lines, count(*) FILTER (line_no > 9) AS later_lines,
           count(*) FILTER (line_no > 9 AND len(cells) >= 19) AS readings
    FROM file_lines
    GROUP BY ALL
), faults AS (
    SELECT file_path, min(line_no) AS first_fault FROM file_cells WHERE problem IS NOT NULL GROUP BY ALL
)
SELECT file_path,
       CASE WHEN lower(file_path) NOT LIKE '%.csv' THEN 'ignored'
            WHEN coalesce(lines, 0) < 9 OR first_fault <= 8 THEN 'bad_preamble'
            WHEN first_fault > 9 THEN 'bad_cell'
            WHEN readings = 0 THEN 'empty' ELSE 'loaded' END AS status,
       octet_length(file_bytes) AS size_bytes,
       coalesce(later_lines, 0) AS data_lines,
       coalesce(later_lines - readings, 0) AS skipped_lines,
       IF(status = 'loaded', readings, 0) AS loaded_rows
FROM station_files LEFT JOIN counted USING (file_path) LEFT JOIN faults USING (file_path)

-- The cells that keep their file from loading.
-- uses: file_cells, file_load_report
SELECT file_path, line_no, field_name, cell_text, problem
FROM file_cells JOIN file_load_report USING (file_path)
WHERE status = 'bad_cell' AND problem IS NOT NULL

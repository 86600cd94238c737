-- Each field of each preamble and full reading line, as written and cleaned, with its problem if any.
-- uses: file_lines, reading_fields
WITH written AS (
    SELECT file_path, line_no, line_no AS field_no, cells[2] AS cell_text FROM file_lines WHERE line_no <= 8
    UNION ALL
    SELECT file_path, line_no, unnest(range(9, 28)), nullif(unnest(cells[1:19]), '')
    FROM file_lines
    WHERE line_no > 9 AND len(cells) >= 19
)
SELECT file_path, line_no, field_name, cell_text,
       regexp_replace(IF(line_no <= 8 AND kind = 'string', cell_text, replace(cell_text, ',', '.')),
                      '^[\s\v\x1c-\x1f\x85\xa0]+|[\s\v\x1c-\x1f\x85\xa0]+$', '', 'g') AS text,
       CASE WHEN text IS NULL THEN IF(line_no <= 8, 'absent', NULL)
            WHEN kind = 'string' THEN IF(field_name = 'state' AND length(text) > 2, 'overflow', NULL)
            WHEN text = '' THEN 'blank'
            WHEN kind = 'int' AND text NOT SIMILAR TO '[+-]?[0-9]+' THEN 'malformed'
            WHEN text NOT SIMILAR TO '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?' THEN 'malformed'
            WHEN kind = 'int' AND try_cast(text AS INTEGER) IS NULL THEN 'overflow'
            WHEN abs(text::DOUBLE) * pow(10, decimals) >= pow(10, digits) - 0.5 THEN 'overflow' END AS problem
FROM written JOIN reading_fields USING (field_no)

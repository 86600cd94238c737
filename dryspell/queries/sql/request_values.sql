-- Each known key of each submitted reading, and whether its value is of the wrong type.
-- uses: reading_fields
WITH members AS (
    SELECT request_id, key, type, value ->> '$' AS text
    FROM (SELECT request_id, CASE WHEN json_valid(payload) THEN payload::JSON END AS body FROM reading_requests),
         json_each(body)
    WHERE json_type(body) = 'OBJECT'
    QUALIFY id = max(id) OVER (PARTITION BY request_id, key)
)
SELECT request_id, field_name, type, IF(field_name = 'radiation_kj_m2', nullif(text, 'null'), text) AS text,
       CASE WHEN type = 'NULL' OR (field_name = 'radiation_kj_m2' AND text = 'null') THEN false
            WHEN kind = 'string' THEN type != 'VARCHAR'
            WHEN text NOT SIMILAR TO '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?' THEN true
            WHEN kind = 'int' THEN text::DOUBLE IS DISTINCT FROM try_cast(text::DOUBLE AS INTEGER)
            ELSE isinf(text::DOUBLE) END AS is_mistyped
FROM members JOIN reading_fields USING (key)

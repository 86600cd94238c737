-- Whether each submitted reading may be published, and which fields fail.
-- uses: request_values, reading_fields
WITH requests AS (
    SELECT request_id,
           (CASE WHEN json_valid(payload) THEN json_type(payload) END) IS DISTINCT FROM 'OBJECT' AS malformed
    FROM reading_requests
), listed AS (
    SELECT request_id, malformed,
           string_agg(field_name, ',' ORDER BY field_no) FILTER (type IS NULL AND NOT malformed) AS absent,
           string_agg(field_name, ',' ORDER BY field_no)
               FILTER (type = 'NULL' AND field_name != 'radiation_kj_m2') AS nulled,
           string_agg(field_name, ',' ORDER BY field_no) FILTER (is_mistyped) AS mistyped
    FROM requests CROSS JOIN reading_fields LEFT JOIN request_values USING (request_id, field_name)
    GROUP BY ALL
)
SELECT request_id, NOT malformed AND coalesce(absent, nulled, mistyped) IS NULL AS is_valid, malformed,
       coalesce(absent, '') AS missing_fields, coalesce(nulled, '') AS null_fields,
       coalesce(mistyped, '') AS mistyped_fields
FROM listed

-- Each known key of each message on the topic of readings, and whether its value is unfit.
-- uses: reading_fields
WITH members AS (
    SELECT msg_offset, key, type, value ->> '$' AS text
    FROM (SELECT msg_offset, CASE WHEN json_valid(payload) THEN payload::JSON END AS body FROM reading_messages),
         json_each(body)
    WHERE json_type(body) = 'OBJECT'
    QUALIFY id = max(id) OVER (PARTITION BY msg_offset, key)
)
SELECT msg_offset, field_name, type, IF(field_name = 'radiation_kj_m2', nullif(text, 'null'), text) AS text,
       CASE WHEN type = 'NULL' OR (field_name = 'radiation_kj_m2' AND text = 'null') THEN false
            WHEN kind = 'string' THEN type != 'VARCHAR' OR (field_name = 'state' AND length(text) > 2)
            WHEN text NOT SIMILAR TO '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?' THEN true
            WHEN kind = 'int' THEN text::DOUBLE IS DISTINCT FROM try_cast(text::DOUBLE AS INTEGER)
            ELSE abs(text::DOUBLE) * pow(10, decimals) >= pow(10, digits) - 0.5 END AS is_mistyped
FROM members JOIN reading_fields USING (key)

-- Station-times that are stored more than once.
-- uses: stored_measures
WITH copies AS (
    SELECT station_id, observed_at, reading_id, list(value ORDER BY field_no) AS measures
    FROM stored_measures
    GROUP BY ALL
), differing AS (
    SELECT station_id, observed_at, string_agg(field_name, ',' ORDER BY field_no) AS fields
    FROM (SELECT station_id, observed_at, field_no, field_name FROM stored_measures
          GROUP BY ALL HAVING count(DISTINCT [value]) > 1)
    GROUP BY ALL
)
SELECT station_id, observed_at, count(*) AS copies, count(DISTINCT measures) AS variants,
       max(reading_id) AS kept_reading_id, coalesce(any_value(fields), '') AS differing_fields
FROM copies LEFT JOIN differing USING (station_id, observed_at)
GROUP BY ALL
HAVING count(*) > 1

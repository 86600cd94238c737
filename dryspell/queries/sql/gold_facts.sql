-- The gold facts of the stored readings.
-- uses: accumulated_index
SELECT * EXCLUDE (index_state) FROM accumulated_index

-- Station records linked through shared codes and names.
WITH RECURSIVE links AS MATERIALIZED (
    SELECT a.station_id AS a, b.station_id AS b
    FROM silver_stations AS a JOIN silver_stations AS b
      ON a.station_code = b.station_code OR (a.region, a.state, a.station_name) = (b.region, b.state, b.station_name)
), reached (station_id, other) AS (
    SELECT station_id, station_id FROM silver_stations
    UNION
    SELECT station_id, b FROM reached JOIN links ON a = other
), members AS (
    SELECT station_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY station_id
), instants AS (
    SELECT group_id, count(DISTINCT observed_at) AS group_instants
    FROM members LEFT JOIN silver_readings USING (station_id)
    GROUP BY group_id
)
SELECT * FROM members JOIN instants USING (group_id)

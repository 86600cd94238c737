-- Each day's cells of extreme risk, joined into zones of touching cells.
-- uses: described_facts
WITH RECURSIVE cells AS MATERIALIZED (
    SELECT obs_date, floor(2 * latitude)::INTEGER AS cell_y, floor(2 * longitude)::INTEGER AS cell_x,
           count(DISTINCT station_id) AS stations
    FROM described_facts
    WHERE risk = 'Perigosíssimo'
    GROUP BY 1, 2, 3
), reached (obs_date, cell_y, cell_x, y, x) AS (
    SELECT obs_date, cell_y, cell_x, cell_y, cell_x FROM cells
    UNION
    SELECT reached.obs_date, reached.cell_y, reached.cell_x, cells.cell_y, cells.cell_x
    FROM reached
    JOIN cells ON cells.obs_date = reached.obs_date AND abs(cells.cell_y - y) <= 1 AND abs(cells.cell_x - x) <= 1
)
SELECT obs_date, cell_y, cell_x, stations, min(y) AS zone_y, first(x ORDER BY y, x) AS zone_x, count(*) AS zone_cells
FROM cells JOIN reached USING (obs_date, cell_y, cell_x)
GROUP BY ALL

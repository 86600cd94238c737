-- Every fact with the one 1, 6 and 12 places later in the series of its station code.
-- uses: described_facts
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY station_code ORDER BY observed_at, station_id) AS n
    FROM described_facts
)
SELECT now.station_code, now.station_id, now.observed_at, horizon, now.risk AS from_risk, later.risk AS to_risk,
       (epoch_us(later.observed_at) - epoch_us(now.observed_at)) / 3600000000 AS hours
FROM numbered AS now
CROSS JOIN unnest([1, 6, 12]) AS horizons (horizon)
JOIN numbered AS later ON later.station_code = now.station_code AND later.n = now.n + horizon

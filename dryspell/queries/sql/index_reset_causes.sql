-- The facts at which rain or a failed sensor wiped out a high index.
-- uses: described_facts
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY observed_at) AS n FROM described_facts
)
SELECT station_id, observed_at,
       CASE WHEN rain_mm > 10 THEN 'heavy_rain'
            WHEN rain_mm IS NULL OR temp_max IS NULL OR humidity IS NULL OR temp_max <= -237.3
                THEN 'missing_input' END AS cause,
       lag(nesterov) OVER series AS lost_index,
       min(observed_at) FILTER (is_high) OVER later AS recovered_at,
       min(n) FILTER (is_high) OVER later - n AS readings_below
FROM numbered
WINDOW series AS (PARTITION BY station_id ORDER BY n),
       later AS (series ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
QUALIFY lag(is_high) OVER series AND cause IS NOT NULL

-- Each station's longest runs of high-risk facts at most an hour apart.
-- uses: described_facts
WITH marked AS (
    SELECT *, lead(observed_at) OVER series AS next_at,
           (lag(is_high) OVER series AND observed_at <= lag(observed_at) OVER series + INTERVAL 1 HOUR)
               IS NOT TRUE AS starts
    FROM described_facts
    WINDOW series AS (PARTITION BY station_id ORDER BY observed_at)
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY station_id ORDER BY observed_at) AS episode
    FROM marked
    WHERE is_high
)
SELECT station_id, min(observed_at) AS started_at, max(observed_at) AS ended_at, count(*) AS readings,
       max(nesterov) AS peak_nesterov,
       CASE WHEN count(next_at) < count(*) THEN 'open'
            WHEN max(next_at) > ended_at + INTERVAL 1 HOUR THEN 'gap' ELSE 'lower_risk' END AS ended_by
FROM numbered
GROUP BY station_id, episode

-- Per station, month and measure, the null readings and their longest run.
-- uses: stored_measures
WITH kept AS (
    SELECT *, date_trunc('month', timezone('UTC', observed_at))::DATE AS obs_month
    FROM stored_measures
    QUALIFY reading_id = max(reading_id) OVER (PARTITION BY station_id, observed_at)
), numbered AS (
    SELECT *, count(value) OVER (PARTITION BY station_id, obs_month, field_name ORDER BY observed_at) AS run FROM kept
), runs AS (
    SELECT station_id, obs_month, field_name, run, count(*) AS size, count(*) - count(value) AS missing
    FROM numbered
    GROUP BY ALL
)
SELECT station_id, obs_month, field_name, sum(size)::BIGINT AS readings, sum(missing)::BIGINT AS null_readings,
       max(missing) AS longest_null_run
FROM runs
GROUP BY ALL

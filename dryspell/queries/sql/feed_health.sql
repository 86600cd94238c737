-- Each station code's delays, repeats, disorder and silence.
-- uses: accepted_messages
WITH ordered AS (
    SELECT *, max(observed_at) OVER (PARTITION BY station_code ORDER BY msg_offset) AS newest
    FROM accepted_messages JOIN reading_messages USING (msg_offset)
)
SELECT station_code, count(*) AS messages, count(*) - count(DISTINCT observed_at) AS repeats,
       count(*) FILTER (observed_at < newest) AS out_of_order,
       floor(max(epoch_us(arrived_at) - epoch_us(observed_at)) / 1000000)::BIGINT AS max_delay_seconds,
       max(observed_at) AS last_observed_at,
       max(observed_at) + INTERVAL 2 HOUR <= max(max(observed_at)) OVER () AS is_silent
FROM ordered
GROUP BY station_code

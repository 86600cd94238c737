-- The stored facts whose index or class the messages change.
-- uses: gold_facts, facts_after_messages
SELECT station_id, observed_at, old.nesterov AS old_nesterov, new.nesterov AS new_nesterov, old.risk AS old_risk,
       new.risk AS new_risk, outcome = 'updated' AS replaced
FROM gold_facts AS old
JOIN facts_after_messages AS new USING (station_id, observed_at)
JOIN readings_after_messages USING (station_id, observed_at)
WHERE old.nesterov != new.nesterov OR old.risk != new.risk

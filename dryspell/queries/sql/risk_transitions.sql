-- The odds of moving from one class to another within each horizon.
-- uses: horizon_pairs
SELECT horizon, from_risk, to_risk, count(*) AS pairs,
       count(*) / sum(count(*)) OVER (PARTITION BY horizon, from_risk) AS probability
FROM horizon_pairs
GROUP BY horizon, from_risk, to_risk

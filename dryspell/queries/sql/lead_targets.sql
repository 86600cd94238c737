-- Every fact's later classes, as names and as model codes.
-- uses: described_facts
SELECT station_id, observed_at, station_code, risk,
       lead(risk, 1) OVER series AS risk_t1h,
       lead(risk, 6) OVER series AS risk_t6h,
       lead(risk, 12) OVER series AS risk_t12h,
       list_position(['Fraco', 'Grande', 'Médio', 'Nenhum', 'Perigosíssimo'], risk_t1h) - 1 AS label_1h,
       list_position(['Fraco', 'Grande', 'Médio', 'Nenhum', 'Perigosíssimo'], risk_t6h) - 1 AS label_6h,
       list_position(['Fraco', 'Grande', 'Médio', 'Nenhum', 'Perigosíssimo'], risk_t12h) - 1 AS label_12h
FROM described_facts
WINDOW series AS (PARTITION BY station_code ORDER BY observed_at, station_id)

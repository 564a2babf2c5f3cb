WITH p AS (SELECT DISTINCT patient_id, locality_id, insured FROM patient),
g AS (SELECT locality_id, insured, count(DISTINCT patient_id) AS n FROM p GROUP BY ALL),
t AS (SELECT locality_id, count(DISTINCT patient_id) AS n FROM p GROUP BY ALL)
SELECT g.locality_id, g.insured, g.n::BIGINT AS patients, g.n::DOUBLE / t.n AS share
FROM g JOIN t ON g.locality_id IS NOT DISTINCT FROM t.locality_id

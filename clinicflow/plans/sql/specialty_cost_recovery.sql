WITH l AS (SELECT DISTINCT * FROM prescription_line), p AS (SELECT DISTINCT * FROM payment), cur AS (SELECT *, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS w FROM appointment QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY recorded_at DESC) = 1),
k AS (SELECT DISTINCT ds.specialty_id, c.prescription_id FROM cur c JOIN doctor_specialty ds ON ds.doctor_specialty_id = c.doctor_specialty_id
      WHERE c.prescription_id IS NOT NULL AND ds.specialty_id IS NOT NULL),
lc AS (SELECT prescription_id, sum(price) AS cost FROM l GROUP BY 1),
pc AS (SELECT prescription_id, sum(amount) AS refunded FROM p GROUP BY 1),
g AS (SELECT k.specialty_id, count(*) AS n, sum(lc.cost) AS cost, sum(pc.refunded) AS refunded
      FROM k LEFT JOIN lc ON lc.prescription_id = k.prescription_id LEFT JOIN pc ON pc.prescription_id = k.prescription_id GROUP BY 1)
SELECT specialty_id, n::BIGINT AS prescriptions, cost::BIGINT AS cost, refunded::BIGINT AS refunded,
  CASE WHEN cost <> 0 THEN (sign(refunded) * sign(cost) * ((2 * abs(refunded::HUGEINT) * 10000 + abs(cost::HUGEINT)) // (2 * abs(cost::HUGEINT))))::DOUBLE / 100 END AS recovery_pct
FROM g

WITH cur AS (SELECT * FROM appointment QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY recorded_at DESC) = 1),
a AS (SELECT prescription_id, count(*) AS n FROM cur WHERE prescription_id IS NOT NULL GROUP BY 1),
p AS (SELECT prescription_id, count(*) AS n FROM (SELECT DISTINCT * FROM payment) WHERE prescription_id IS NOT NULL GROUP BY 1)
SELECT r.prescription_id, coalesce(a.n, 0)::BIGINT AS appointments, coalesce(p.n, 0)::BIGINT AS payments
FROM prescription r LEFT JOIN a ON a.prescription_id = r.prescription_id LEFT JOIN p ON p.prescription_id = r.prescription_id
WHERE coalesce(a.n, 0) > 1 OR coalesce(p.n, 0) > 1

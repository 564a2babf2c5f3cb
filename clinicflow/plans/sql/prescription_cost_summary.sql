WITH l AS (SELECT DISTINCT * FROM prescription_line), p AS (SELECT DISTINCT * FROM payment), cur AS (SELECT *, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS w FROM appointment QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY recorded_at DESC) = 1),
lc AS (SELECT l.prescription_id, count(*) AS lines, sum(l.price) AS cost, sum(m.current_price) AS cv
       FROM l LEFT JOIN medication m ON m.medication_id = l.medication_id GROUP BY 1),
pc AS (SELECT prescription_id, count(*) AS payments, sum(amount) AS refunded FROM p GROUP BY 1),
ac AS (SELECT prescription_id, count(*) AS n FROM cur WHERE prescription_id IS NOT NULL GROUP BY 1)
SELECT r.prescription_id, coalesce(lc.lines, 0)::BIGINT AS lines, coalesce(lc.cost, 0)::BIGINT AS cost,
  coalesce(lc.cv, 0)::BIGINT AS current_value, coalesce(pc.payments, 0)::BIGINT AS payments,
  coalesce(pc.refunded, 0)::BIGINT AS refunded, coalesce(ac.n, 0)::BIGINT AS appointments,
  (coalesce(lc.cost, 0) - coalesce(pc.refunded, 0))::BIGINT AS balance
FROM prescription r LEFT JOIN lc ON lc.prescription_id = r.prescription_id
LEFT JOIN pc ON pc.prescription_id = r.prescription_id LEFT JOIN ac ON ac.prescription_id = r.prescription_id

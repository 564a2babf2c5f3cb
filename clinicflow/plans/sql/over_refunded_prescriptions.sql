WITH l AS (SELECT DISTINCT * FROM prescription_line), p AS (SELECT DISTINCT * FROM payment),
c AS (SELECT prescription_id, sum(price) AS cost FROM l GROUP BY 1),
pp AS (SELECT prescription_id, count(*) AS payments, sum(amount) AS refunded, count(amount) AS k FROM p GROUP BY 1)
SELECT r.prescription_id, coalesce(c.cost, 0)::BIGINT AS cost, pp.refunded::BIGINT AS refunded, pp.payments::BIGINT AS payments
FROM prescription r JOIN pp ON pp.prescription_id = r.prescription_id LEFT JOIN c ON c.prescription_id = r.prescription_id
WHERE pp.k > 0 AND pp.refunded > coalesce(c.cost, 0)

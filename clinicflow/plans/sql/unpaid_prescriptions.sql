WITH l AS (SELECT DISTINCT * FROM prescription_line), d AS (SELECT date_id, try(make_date(year, month, day)) AS dt FROM calendar_day),
c AS (SELECT prescription_id, count(*) AS lines, sum(price) AS cost FROM l GROUP BY 1)
SELECT r.prescription_id, c.lines::BIGINT AS lines, c.cost::BIGINT AS cost, d.dt AS prescribed_on
FROM prescription r JOIN c ON c.prescription_id = r.prescription_id LEFT JOIN d ON d.date_id = r.prescribed_date_id
WHERE NOT EXISTS (SELECT 1 FROM payment p WHERE p.prescription_id = r.prescription_id)

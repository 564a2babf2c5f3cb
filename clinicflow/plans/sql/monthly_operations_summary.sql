WITH cur AS (SELECT *, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS w FROM appointment QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY recorded_at DESC) = 1), d AS (SELECT date_id, try(make_date(year, month, day)) AS dt FROM calendar_day),
a AS (SELECT c.*, date_trunc('month', s.dt)::DATE AS month FROM cur c JOIN d s ON s.date_id = c.scheduled_date_id WHERE s.dt IS NOT NULL),
o AS (SELECT month, count(*) AS n, count(*) FILTER (WHERE w = 'atendido') AS att, count(*) FILTER (WHERE w = 'ausente') AS ns,
      count(*) FILTER (WHERE w = 'cancelado') AS can FROM a GROUP BY month),
rx AS (SELECT DISTINCT month, prescription_id FROM a WHERE w = 'atendido' AND prescription_id IS NOT NULL),
lc AS (SELECT prescription_id, sum(price) AS cost FROM (SELECT DISTINCT * FROM prescription_line) GROUP BY 1),
pc AS (SELECT prescription_id, sum(amount) AS refunded FROM (SELECT DISTINCT * FROM payment) GROUP BY 1),
m AS (SELECT rx.month, count(*) AS k, sum(lc.cost) AS cost, sum(pc.refunded) AS refunded
      FROM rx LEFT JOIN lc ON lc.prescription_id = rx.prescription_id LEFT JOIN pc ON pc.prescription_id = rx.prescription_id GROUP BY rx.month)
SELECT o.month, o.n::BIGINT AS appointments, o.att::BIGINT AS attended, o.ns::BIGINT AS no_shows, o.can::BIGINT AS cancelled,
  coalesce(m.k, 0)::BIGINT AS prescriptions, m.cost::BIGINT AS cost, m.refunded::BIGINT AS refunded
FROM o LEFT JOIN m ON m.month = o.month

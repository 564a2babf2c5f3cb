WITH pr AS (
  SELECT r.prescription_id, sum(i.price) AS cost, f.day AS d, f.month AS m, f.year AS y
  FROM prescription_line i
  JOIN prescription r ON i.prescription_id = r.prescription_id
  JOIN calendar_day f ON f.date_id = r.prescribed_date_id
  GROUP BY r.prescription_id, f.day, f.month, f.year
), pp AS (
  SELECT pr.*, f2.day AS pd, f2.month AS pm, f2.year AS py, p.amount
  FROM pr LEFT JOIN payment p ON p.prescription_id = pr.prescription_id
  LEFT JOIN calendar_day f2 ON p.paid_date_id = f2.date_id
)
SELECT prescription_id, cost::BIGINT AS cost, amount::BIGINT AS refunded,
  make_date(y, m, d) AS prescribed_on, make_date(py, pm, pd) AS paid_on,
  (make_date(py, pm, pd) - make_date(y, m, d))::INTEGER AS delay_days
FROM pp ORDER BY prescription_id

WITH d AS (SELECT date_id, try(make_date(year, month, day)) AS dt FROM calendar_day),
rx AS (
  SELECT r.prescription_id, d.dt, c.cost FROM prescription r JOIN d ON d.date_id = r.prescribed_date_id
  JOIN (SELECT prescription_id, sum(price) AS cost FROM (SELECT DISTINCT * FROM prescription_line) GROUP BY 1) c
    ON c.prescription_id = r.prescription_id
  WHERE d.dt IS NOT NULL AND c.cost IS NOT NULL
),
ends AS (
  SELECT last_day(m::DATE) AS month_end
  FROM (SELECT unnest(generate_series(date_trunc('month', min(dt)), date_trunc('month', max(dt)), INTERVAL 1 MONTH)) AS m FROM rx)
),
paid AS (
  SELECT p.prescription_id, d.dt, p.amount FROM (SELECT DISTINCT * FROM payment) p JOIN d ON d.date_id = p.paid_date_id
  WHERE d.dt IS NOT NULL AND p.amount IS NOT NULL
),
open AS (
  SELECT e.month_end, e.month_end - rx.dt AS age, any_value(rx.cost) - coalesce(sum(p.amount), 0) AS balance
  FROM rx JOIN ends e ON rx.dt <= e.month_end LEFT JOIN paid p ON p.prescription_id = rx.prescription_id AND p.dt <= e.month_end
  GROUP BY rx.prescription_id, rx.dt, e.month_end
)
SELECT month_end, CASE WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60' WHEN age <= 90 THEN '61-90' ELSE 'over 90' END AS age_band,
  count(*)::BIGINT AS prescriptions, sum(balance)::BIGINT AS outstanding
FROM open WHERE balance > 0 GROUP BY 1, 2

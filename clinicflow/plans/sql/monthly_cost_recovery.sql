WITH pr AS (
  SELECT r.prescription_id, sum(i.price) AS cost, sum(m.current_price) AS cur
  FROM prescription_line i
  JOIN prescription r ON i.prescription_id = r.prescription_id
  JOIN medication m ON m.medication_id = i.medication_id
  GROUP BY r.prescription_id
), g AS (
  SELECT f.year AS y, f.month AS mo, sum(pr.cost) AS cost, sum(pr.cur) AS cur, sum(p.amount) AS refunded
  FROM pr LEFT JOIN payment p ON p.prescription_id = pr.prescription_id
  LEFT JOIN calendar_day f ON p.paid_date_id = f.date_id
  GROUP BY f.year, f.month
), t AS (
  SELECT *, cost - cur AS diff, sum(cost) OVER () AS tc, sum(cur) OVER () AS tv FROM g
)
SELECT make_date(y, mo, 1) AS paid_month, cost::BIGINT AS cost, cur::BIGINT AS current_value,
  refunded::BIGINT AS refunded, diff::BIGINT AS diff,
  CASE WHEN cost <> 0 THEN (sign(diff) * sign(cost) * ((2 * abs(diff::HUGEINT) * 10000 + abs(cost::HUGEINT)) // (2 * abs(cost::HUGEINT))))::DOUBLE / 100 END AS diff_pct,
  tc::BIGINT AS total_cost, tv::BIGINT AS total_current_value, (tc - tv)::BIGINT AS total_diff,
  CASE WHEN tc <> 0 THEN (sign(tc - tv) * sign(tc) * ((2 * abs((tc - tv)::HUGEINT) * 10000 + abs(tc::HUGEINT)) // (2 * abs(tc::HUGEINT))))::DOUBLE / 100 END AS total_diff_pct
FROM t ORDER BY y NULLS LAST, mo NULLS LAST

WITH l AS (SELECT DISTINCT * FROM prescription_line),
g AS (
  SELECT l.medication_id, count(*) AS lines, sum(l.price) AS historical, max(m.current_price) * count(*) AS cur
  FROM l JOIN medication m ON m.medication_id = l.medication_id
  WHERE l.price IS NOT NULL AND m.current_price IS NOT NULL GROUP BY 1
)
SELECT medication_id, lines::BIGINT AS lines, historical::BIGINT AS historical, cur::BIGINT AS current, (cur - historical)::BIGINT AS gap,
  CASE WHEN historical <> 0 THEN (sign(cur - historical) * sign(historical) * ((2 * abs((cur - historical)::HUGEINT) * 10000 + abs(historical::HUGEINT)) // (2 * abs(historical::HUGEINT))))::DOUBLE / 100 END AS gap_pct
FROM g

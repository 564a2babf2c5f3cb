WITH c AS (
  SELECT m.reason, count(*) AS n
  FROM appointment t JOIN cancellation_reason m ON m.reason_id = t.reason_id
  WHERE t.status = 'Cancelado'
  GROUP BY m.reason
), t AS (SELECT *, sum(n) OVER () AS tot FROM c)
SELECT reason, n::BIGINT AS cancellations,
  CASE WHEN tot <> 0 THEN (sign(n) * sign(tot) * ((2 * abs(n::HUGEINT) * 10000 + abs(tot::HUGEINT)) // (2 * abs(tot::HUGEINT))))::DOUBLE / 100 END AS pct
FROM t ORDER BY n DESC, reason

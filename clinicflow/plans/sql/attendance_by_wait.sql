WITH w AS (
  SELECT a.status,
    make_date(f2.year, f2.month, f2.day) - make_date(f1.year, f1.month, f1.day) AS wait
  FROM appointment a
  JOIN calendar_day f1 ON a.requested_date_id = f1.date_id
  JOIN calendar_day f2 ON a.scheduled_date_id = f2.date_id
), b AS (
  SELECT status, CASE WHEN wait < 0 THEN 'Error registro' WHEN wait <= 7 THEN '0-7 días'
    WHEN wait <= 14 THEN '8-14 días' WHEN wait <= 30 THEN '15-30 días' ELSE '>30 días' END AS wait_band
  FROM w
), g AS (
  SELECT wait_band, count(*) AS n, count(*) FILTER (WHERE status = 'Atendido') AS att FROM b GROUP BY wait_band
)
SELECT wait_band, n::BIGINT AS appointments, att::BIGINT AS attended,
  CASE WHEN n <> 0 THEN (sign(att) * sign(n) * ((2 * abs(att::HUGEINT) * 10000 + abs(n::HUGEINT)) // (2 * abs(n::HUGEINT))))::DOUBLE / 100 END AS attendance_pct
FROM g ORDER BY wait_band

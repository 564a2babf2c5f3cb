WITH cur AS (SELECT *, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS w FROM appointment QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY recorded_at DESC) = 1), d AS (SELECT date_id, try(make_date(year, month, day)) AS dt FROM calendar_day),
x AS (
  SELECT ds.specialty_id, c.w, s.dt - r.dt AS wait
  FROM cur c JOIN d r ON r.date_id = c.requested_date_id JOIN d s ON s.date_id = c.scheduled_date_id
  JOIN doctor_specialty ds ON ds.doctor_specialty_id = c.doctor_specialty_id
  WHERE r.dt IS NOT NULL AND s.dt IS NOT NULL
), b AS (
  SELECT specialty_id, w, CASE WHEN wait < 0 THEN 'Error registro' WHEN wait <= 7 THEN '0-7 días'
    WHEN wait <= 14 THEN '8-14 días' WHEN wait <= 30 THEN '15-30 días' ELSE '>30 días' END AS wait_band FROM x
), g AS (SELECT specialty_id, wait_band, count(*) AS n, count(*) FILTER (WHERE w = 'atendido') AS att FROM b GROUP BY ALL)
SELECT specialty_id, wait_band, n::BIGINT AS appointments, att::BIGINT AS attended,
  CASE WHEN n <> 0 THEN (sign(att) * sign(n) * ((2 * abs(att::HUGEINT) * 10000 + abs(n::HUGEINT)) // (2 * abs(n::HUGEINT))))::DOUBLE / 100 END AS attendance_pct
FROM g

WITH cur AS (SELECT *, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS w FROM appointment QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY recorded_at DESC) = 1),
k AS (
  SELECT c.facility_id, make_date(f.year, f.month, 1) AS month, c.w
  FROM cur c JOIN calendar_day f ON f.date_id = c.scheduled_date_id JOIN facility fa ON fa.facility_id = c.facility_id
  WHERE f.year IS NOT NULL AND f.month IS NOT NULL AND f.day IS NOT NULL
), cnt AS (SELECT facility_id, month, count(*) AS n, count(*) FILTER (WHERE w = 'atendido') AS att FROM k GROUP BY ALL),
months AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM k HAVING count(*) > 0),
g AS (SELECT fa.facility_id, m.month, coalesce(cnt.n, 0) AS n, coalesce(cnt.att, 0) AS att
      FROM (SELECT DISTINCT facility_id FROM facility) fa CROSS JOIN months m
      LEFT JOIN cnt ON cnt.facility_id = fa.facility_id AND cnt.month = m.month)
SELECT facility_id, month, n::BIGINT AS appointments, att::BIGINT AS attended,
  CASE WHEN n > 0 THEN att::DOUBLE / n END AS attendance_rate
FROM g

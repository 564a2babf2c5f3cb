WITH cur AS (SELECT *, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS w FROM appointment QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY recorded_at DESC) = 1), d AS (SELECT date_id, try(make_date(year, month, day)) AS dt FROM calendar_day),
x AS (
  SELECT c.facility_id, s.dt AS day, count(*) FILTER (WHERE w = 'atendido') AS a, count(*) FILTER (WHERE w = 'ausente') AS n
  FROM cur c JOIN d s ON s.date_id = c.scheduled_date_id
  WHERE c.facility_id IS NOT NULL AND s.dt IS NOT NULL AND c.w IN ('atendido', 'ausente')
  GROUP BY ALL
), r AS (
  SELECT facility_id, day, sum(a) OVER w AS att, sum(n) OVER w AS ns FROM x
  WINDOW w AS (PARTITION BY facility_id ORDER BY day RANGE BETWEEN INTERVAL 89 DAY PRECEDING AND CURRENT ROW)
)
SELECT facility_id, day, att::BIGINT AS attended, ns::BIGINT AS no_shows,
  CASE WHEN att + ns > 0 THEN ns::DOUBLE / (att + ns) END AS no_show_rate
FROM r

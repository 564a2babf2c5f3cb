WITH cur AS (SELECT * FROM appointment QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY recorded_at DESC) = 1), d AS (SELECT date_id, try(make_date(year, month, day)) AS dt FROM calendar_day),
w AS (
  SELECT ds.specialty_id, year(s.dt) AS year, s.dt - r.dt AS wait
  FROM cur c JOIN d r ON r.date_id = c.requested_date_id JOIN d s ON s.date_id = c.scheduled_date_id
  JOIN doctor_specialty ds ON ds.doctor_specialty_id = c.doctor_specialty_id
  WHERE r.dt IS NOT NULL AND s.dt IS NOT NULL AND ds.specialty_id IS NOT NULL AND s.dt - r.dt >= 0
)
SELECT specialty_id, year::INTEGER AS year, count(*)::BIGINT AS appointments, median(wait)::DOUBLE AS median_wait,
  (count(*) FILTER (WHERE wait > 30))::DOUBLE / count(*) AS long_wait_share
FROM w GROUP BY 1, 2

WITH cur AS (SELECT * FROM appointment QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY recorded_at DESC) = 1),
d AS (SELECT date_id, try(make_date(year, month, day)) AS dt FROM calendar_day)
SELECT s.specialty_id, date_trunc('week', d.dt)::DATE AS request_week, count(*)::BIGINT AS waiting,
  (count(*) FILTER (WHERE c.scheduled_date_id IS NULL))::BIGINT AS unscheduled
FROM cur c LEFT JOIN doctor_specialty s ON s.doctor_specialty_id = c.doctor_specialty_id LEFT JOIN d ON d.date_id = c.requested_date_id
WHERE c.attended_date_id IS NULL AND coalesce(lower(regexp_replace(c.status, '^\s+|\s+$', '', 'g')), 'pendiente') = 'pendiente'
GROUP BY 1, 2

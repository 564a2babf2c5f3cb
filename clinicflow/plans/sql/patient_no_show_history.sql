WITH cur AS (SELECT *, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS w FROM appointment QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY recorded_at DESC) = 1), d AS (SELECT date_id, try(make_date(year, month, day)) AS dt FROM calendar_day)
SELECT c.patient_id, count(*)::BIGINT AS appointments,
  count(*) FILTER (WHERE w = 'atendido')::BIGINT AS attended, count(*) FILTER (WHERE w = 'ausente')::BIGINT AS no_shows,
  count(*) FILTER (WHERE w = 'cancelado')::BIGINT AS cancelled, min(s.dt) AS first_on, max(s.dt) AS last_on
FROM cur c LEFT JOIN d s ON s.date_id = c.scheduled_date_id
WHERE c.patient_id IS NOT NULL GROUP BY c.patient_id

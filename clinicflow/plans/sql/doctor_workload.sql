WITH cur AS (SELECT *, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS w FROM appointment QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY recorded_at DESC) = 1)
SELECT ds.doctor_id, count(*)::BIGINT AS appointments,
  count(*) FILTER (WHERE w = 'atendido')::BIGINT AS attended, count(*) FILTER (WHERE w = 'ausente')::BIGINT AS no_shows,
  count(*) FILTER (WHERE w = 'cancelado')::BIGINT AS cancelled,
  count(DISTINCT c.patient_id)::BIGINT AS patients, count(DISTINCT ds.specialty_id)::BIGINT AS specialties
FROM cur c JOIN doctor_specialty ds ON ds.doctor_specialty_id = c.doctor_specialty_id
WHERE ds.doctor_id IS NOT NULL GROUP BY ds.doctor_id

WITH cur AS (SELECT *, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS w FROM appointment QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY recorded_at DESC) = 1)
SELECT ds.specialty_id, f.year::INTEGER AS year, f.month::INTEGER AS month,
  count(*) FILTER (WHERE w = 'atendido')::BIGINT AS attended, count(*) FILTER (WHERE w = 'ausente')::BIGINT AS no_shows,
  (count(*) FILTER (WHERE w = 'ausente'))::DOUBLE / count(*) AS no_show_rate
FROM cur c JOIN doctor_specialty ds ON ds.doctor_specialty_id = c.doctor_specialty_id
JOIN calendar_day f ON f.date_id = c.scheduled_date_id
WHERE ds.specialty_id IS NOT NULL AND f.year IS NOT NULL AND f.month IS NOT NULL AND c.w IN ('atendido', 'ausente')
GROUP BY 1, 2, 3

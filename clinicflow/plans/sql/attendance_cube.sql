WITH cur AS (SELECT *, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS w FROM appointment QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY recorded_at DESC) = 1),
x AS (
  SELECT ds.specialty_id, c.facility_id, f.year, c.w
  FROM cur c LEFT JOIN doctor_specialty ds ON ds.doctor_specialty_id = c.doctor_specialty_id
  LEFT JOIN calendar_day f ON f.date_id = c.scheduled_date_id
)
SELECT grouping(specialty_id, facility_id, year)::INTEGER AS level, specialty_id, facility_id, year::INTEGER AS year,
  count(*)::BIGINT AS appointments, count(*) FILTER (WHERE w = 'atendido')::BIGINT AS attended
FROM x GROUP BY CUBE (specialty_id, facility_id, year)

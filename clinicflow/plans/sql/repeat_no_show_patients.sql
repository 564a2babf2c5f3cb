WITH cur AS (SELECT *, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS w FROM appointment QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY recorded_at DESC) = 1), d AS (SELECT date_id, try(make_date(year, month, day)) AS dt FROM calendar_day),
p AS (
  SELECT ds.specialty_id, year(s.dt) AS year, c.patient_id, count(*) AS k
  FROM cur c JOIN doctor_specialty ds ON ds.doctor_specialty_id = c.doctor_specialty_id JOIN d s ON s.date_id = c.scheduled_date_id
  WHERE c.w = 'ausente' AND c.patient_id IS NOT NULL AND c.patient_id <> 99999999 AND ds.specialty_id IS NOT NULL AND s.dt IS NOT NULL
  GROUP BY 1, 2, 3 HAVING count(*) >= 3
)
SELECT specialty_id, year::INTEGER AS year, count(*)::BIGINT AS patients, sum(k)::BIGINT AS no_shows FROM p GROUP BY 1, 2

WITH d AS (SELECT date_id, try(make_date(year, month, day)) AS dt FROM calendar_day), cur AS (SELECT * FROM appointment QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY recorded_at DESC) = 1),
visits AS (
  SELECT DISTINCT c.patient_id, s.specialty_id, d.dt FROM cur c
  JOIN doctor_specialty s ON s.doctor_specialty_id = c.doctor_specialty_id JOIN d ON d.date_id = c.scheduled_date_id
  WHERE lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'atendido' AND c.patient_id <> 99999999 AND s.specialty_id IS NOT NULL AND d.dt IS NOT NULL
),
later AS (
  SELECT a.patient_id, a.specialty_id, a.dt, min(b.dt) AS next_dt FROM visits a JOIN visits b ON b.patient_id = a.patient_id AND b.dt > a.dt
  GROUP BY ALL HAVING min(b.dt) - a.dt <= 90
),
pairs AS (
  SELECT l.patient_id, l.specialty_id AS f, b.specialty_id AS t FROM later l JOIN visits b ON b.patient_id = l.patient_id AND b.dt = l.next_dt
)
SELECT f AS from_specialty_id, t AS to_specialty_id, count(*)::BIGINT AS moves, count(DISTINCT patient_id)::BIGINT AS patients,
  count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY f) AS share
FROM pairs GROUP BY 1, 2

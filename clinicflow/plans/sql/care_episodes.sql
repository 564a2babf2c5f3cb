WITH cur AS (SELECT *, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS w FROM appointment QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY recorded_at DESC) = 1), d AS (SELECT date_id, try(make_date(year, month, day)) AS dt FROM calendar_day),
v AS (
  SELECT c.patient_id, ds.specialty_id, s.dt
  FROM cur c JOIN doctor_specialty ds ON ds.doctor_specialty_id = c.doctor_specialty_id
  JOIN d s ON s.date_id = c.scheduled_date_id
  WHERE c.w = 'atendido' AND c.patient_id IS NOT NULL AND ds.specialty_id IS NOT NULL AND s.dt IS NOT NULL
), n AS (
  SELECT *, CASE WHEN lag(dt) OVER w IS NULL OR dt - lag(dt) OVER w > 30 THEN 1 ELSE 0 END AS new
  FROM v WINDOW w AS (PARTITION BY patient_id, specialty_id ORDER BY dt)
), e AS (
  SELECT *, sum(new) OVER (PARTITION BY patient_id, specialty_id ORDER BY dt, new DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ep FROM n
)
SELECT patient_id, specialty_id, ep::INTEGER AS episode_no, min(dt) AS first_visit, max(dt) AS last_visit, count(*)::BIGINT AS visits
FROM e GROUP BY patient_id, specialty_id, ep

WITH cur AS (SELECT *, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS w FROM appointment QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY recorded_at DESC) = 1), d AS (SELECT date_id, try(make_date(year, month, day)) AS dt FROM calendar_day),
v AS (
  SELECT DISTINCT c.patient_id, s.dt FROM cur c JOIN d s ON s.date_id = c.scheduled_date_id
  WHERE c.w = 'atendido' AND c.patient_id IS NOT NULL AND c.patient_id <> 99999999 AND s.dt IS NOT NULL
), f AS (SELECT patient_id, min(dt) AS first_on FROM v GROUP BY 1),
p AS (
  SELECT f.patient_id, f.first_on, max(CASE WHEN v.dt - f.first_on BETWEEN 1 AND 90 THEN 1 ELSE 0 END) AS returned
  FROM f JOIN v ON v.patient_id = f.patient_id GROUP BY ALL
)
SELECT date_trunc('month', first_on)::DATE AS cohort_month, count(*)::BIGINT AS patients, sum(returned)::BIGINT AS returned,
  sum(returned)::DOUBLE / count(*) AS return_rate
FROM p GROUP BY 1

WITH cur AS (SELECT *, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS w FROM appointment QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY recorded_at DESC) = 1), d AS (SELECT date_id, try(make_date(year, month, day)) AS dt FROM calendar_day),
b AS (
  SELECT patient_id, CASE WHEN min(birth_date_id) = max(birth_date_id) AND count(birth_date_id) = count(*) THEN min(birth_date_id) END AS bid
  FROM patient GROUP BY patient_id
), x AS (
  SELECT c.w, s.dt AS sch, bd.dt AS born
  FROM cur c JOIN d s ON s.date_id = c.scheduled_date_id
  LEFT JOIN b ON b.patient_id = c.patient_id LEFT JOIN d bd ON bd.date_id = b.bid
  WHERE s.dt IS NOT NULL
), a AS (
  SELECT *, year(sch) - year(born) - CASE WHEN month(sch) < month(born) OR (month(sch) = month(born) AND day(sch) < day(born)) THEN 1 ELSE 0 END AS age FROM x
)
SELECT year(sch)::INTEGER AS year,
  CASE WHEN born IS NULL OR age < 0 THEN 'unknown' WHEN age >= 65 THEN '65+' WHEN age >= 45 THEN '45-64'
       WHEN age >= 30 THEN '30-44' WHEN age >= 15 THEN '15-29' ELSE '0-14' END AS band,
  count(*)::BIGINT AS appointments, count(*) FILTER (WHERE w = 'atendido')::BIGINT AS attended,
  count(*) FILTER (WHERE w = 'ausente')::BIGINT AS no_shows,
  CASE WHEN count(*) FILTER (WHERE w IN ('atendido', 'ausente')) > 0 THEN
    (count(*) FILTER (WHERE w = 'ausente'))::DOUBLE / count(*) FILTER (WHERE w IN ('atendido', 'ausente')) END AS no_show_rate
FROM a GROUP BY 1, 2

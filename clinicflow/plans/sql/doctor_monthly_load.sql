WITH cur AS (SELECT *, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS w FROM appointment QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY recorded_at DESC) = 1), d AS (SELECT date_id, try(make_date(year, month, day)) AS dt FROM calendar_day),
m AS (
  SELECT ds.doctor_id, date_trunc('month', s.dt)::DATE AS month, count(*) AS n, count(*) FILTER (WHERE c.w = 'atendido') AS att
  FROM cur c JOIN doctor_specialty ds ON ds.doctor_specialty_id = c.doctor_specialty_id JOIN d s ON s.date_id = c.scheduled_date_id
  WHERE ds.doctor_id IS NOT NULL AND s.dt IS NOT NULL GROUP BY 1, 2
), u AS (SELECT doctor_id, median(n)::DOUBLE AS med FROM m GROUP BY 1)
SELECT m.doctor_id, m.month, m.n::BIGINT AS appointments, m.att::BIGINT AS attended, u.med AS median_month,
  m.n / u.med AS load_ratio, m.n > u.med * 1.5 AS overloaded
FROM m JOIN u ON u.doctor_id = m.doctor_id

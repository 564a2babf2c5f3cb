WITH d AS (SELECT date_id, try(make_date(year, month, day)) AS dt FROM calendar_day),
v AS (SELECT *, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS w FROM appointment QUALIFY row_number() OVER (PARTITION BY appointment_id, recorded_at) = 1),
cuts AS (
  SELECT m + INTERVAL 1 MONTH AS cut
  FROM (SELECT unnest(generate_series(date_trunc('month', min(recorded_at)::TIMESTAMP), date_trunc('month', max(recorded_at)::TIMESTAMP), INTERVAL 1 MONTH)) AS m FROM v)
),
known AS (
  SELECT c.cut, max_by(v, v.recorded_at) AS b FROM v JOIN cuts c ON v.recorded_at::TIMESTAMP < c.cut GROUP BY c.cut, v.appointment_id
)
SELECT date_trunc('month', d.dt)::DATE AS month, (cut - INTERVAL 1 DAY)::DATE AS known_at, count(*)::BIGINT AS appointments,
  (count(*) FILTER (WHERE b.w = 'atendido'))::BIGINT AS attended, (count(*) FILTER (WHERE b.w = 'ausente'))::BIGINT AS no_shows,
  (count(*) FILTER (WHERE b.w = 'cancelado'))::BIGINT AS cancelled
FROM known JOIN d ON d.date_id = b.scheduled_date_id WHERE d.dt IS NOT NULL GROUP BY 1, 2

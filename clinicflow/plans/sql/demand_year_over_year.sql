WITH cur AS (SELECT *, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS w FROM appointment QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY recorded_at DESC) = 1), d AS (SELECT date_id, try(make_date(year, month, day)) AS dt FROM calendar_day), k AS (
  SELECT ds.specialty_id, date_trunc('month', s.dt)::DATE AS month
  FROM cur c JOIN doctor_specialty ds ON ds.doctor_specialty_id = c.doctor_specialty_id
  JOIN d s ON s.date_id = c.scheduled_date_id
  WHERE ds.specialty_id IS NOT NULL AND s.dt IS NOT NULL
), cnt AS (SELECT specialty_id, month, count(*) AS n FROM k GROUP BY ALL),
months AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM k HAVING count(*) > 0),
ids AS (SELECT DISTINCT specialty_id FROM specialty),
g AS (SELECT i.specialty_id, m.month, coalesce(cnt.n, 0) AS demand FROM ids i CROSS JOIN months m
  LEFT JOIN cnt ON cnt.specialty_id = i.specialty_id AND cnt.month = m.month),
y AS (SELECT *, lag(demand, 12) OVER (PARTITION BY specialty_id ORDER BY month) AS prior FROM g)
SELECT specialty_id, month, demand::BIGINT AS demand, prior::BIGINT AS prior_year_demand,
  CASE WHEN prior <> 0 THEN (sign(demand - prior) * sign(prior) * ((2 * abs((demand - prior)::HUGEINT) * 10000 + abs(prior::HUGEINT)) // (2 * abs(prior::HUGEINT))))::DOUBLE / 100 END AS change_pct
FROM y

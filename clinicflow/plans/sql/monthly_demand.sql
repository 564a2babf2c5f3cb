WITH months AS (SELECT DISTINCT month FROM calendar_day),
names AS (SELECT DISTINCT specialty FROM specialty),
d AS (
  SELECT f.month, s.specialty, count(*) AS demand
  FROM appointment a
  JOIN doctor_specialty ds ON a.doctor_specialty_id = ds.doctor_specialty_id
  JOIN specialty s ON s.specialty_id = ds.specialty_id
  JOIN calendar_day f ON a.scheduled_date_id = f.date_id
  GROUP BY s.specialty, f.month
), g AS (
  SELECT m.month, n.specialty, coalesce(d.demand, 0) AS demand
  FROM months m CROSS JOIN names n
  LEFT JOIN d ON d.month = m.month AND d.specialty = n.specialty
)
SELECT month::INTEGER AS month, specialty, demand::BIGINT AS demand,
  (lag(demand, 1) OVER (PARTITION BY specialty ORDER BY month ASC NULLS LAST))::BIGINT AS prev_demand
FROM g
ORDER BY specialty NULLS LAST, month NULLS LAST

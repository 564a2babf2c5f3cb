WITH rep AS (
  SELECT year, month, day FROM calendar_day
  WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
  GROUP BY ALL HAVING count(*) > 1
), c AS (
  SELECT f.date_id, f.day, f.month, f.year,
    CASE WHEN f.day IS NULL OR f.month IS NULL OR f.year IS NULL THEN 'missing_part'
         WHEN try(make_date(f.year, f.month, f.day)) IS NULL THEN 'impossible'
         WHEN EXISTS (SELECT 1 FROM rep r WHERE r.year = f.year AND r.month = f.month AND r.day = f.day) THEN 'repeated_date'
    END AS problem
  FROM calendar_day f
), u AS (
  SELECT v, count(*) AS n FROM (
    SELECT scheduled_date_id AS v FROM appointment UNION ALL
    SELECT attended_date_id FROM appointment UNION ALL
    SELECT requested_date_id FROM appointment UNION ALL
    SELECT prescribed_date_id FROM prescription UNION ALL
    SELECT paid_date_id FROM payment UNION ALL
    SELECT birth_date_id FROM patient) x
  WHERE v IS NOT NULL GROUP BY v
)
SELECT c.date_id, c.day::INTEGER AS day, c.month::INTEGER AS month, c.year::INTEGER AS year, c.problem,
  coalesce(u.n, 0)::BIGINT AS uses
FROM c LEFT JOIN u ON u.v = c.date_id WHERE c.problem IS NOT NULL

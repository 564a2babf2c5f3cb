WITH c AS (
  SELECT s.specialty, p.insured, count(*) AS no_shows
  FROM appointment a
  JOIN doctor_specialty ds ON a.doctor_specialty_id = ds.doctor_specialty_id
  JOIN specialty s ON s.specialty_id = ds.specialty_id
  JOIN patient p ON a.patient_id = p.patient_id
  WHERE upper(a.status) = 'AUSENTE'
  GROUP BY s.specialty, p.insured
), t AS (
  SELECT *, sum(no_shows) OVER (PARTITION BY specialty) AS tot FROM c
)
SELECT specialty, insured, no_shows::BIGINT AS no_shows,
  CASE WHEN tot <> 0 THEN (sign(no_shows) * sign(tot) * ((2 * abs(no_shows::HUGEINT) * 10000 + abs(tot::HUGEINT)) // (2 * abs(tot::HUGEINT))))::DOUBLE / 100 END AS pct_of_specialty
FROM t
ORDER BY specialty NULLS LAST, insured NULLS LAST

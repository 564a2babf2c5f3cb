WITH r AS (
  SELECT a.prescription_id, s.specialty
  FROM appointment a
  JOIN doctor_specialty ds ON a.doctor_specialty_id = ds.doctor_specialty_id
  JOIN specialty s ON s.specialty_id = ds.specialty_id
  WHERE a.prescription_id IS NOT NULL
), g AS (
  SELECT r.specialty, count(i.medication_id) AS medications, sum(i.price) AS spend
  FROM r JOIN prescription_line i ON r.prescription_id = i.prescription_id
  GROUP BY r.specialty
), t AS (SELECT *, sum(spend) OVER () AS tot FROM g)
SELECT specialty, medications::BIGINT AS medications, spend::BIGINT AS spend,
  CASE WHEN tot <> 0 THEN (sign(spend) * sign(tot) * ((2 * abs(spend::HUGEINT) * 100000 + abs(tot::HUGEINT)) // (2 * abs(tot::HUGEINT))))::DOUBLE / 1000 END AS pct_of_spend
FROM t ORDER BY medications DESC, specialty

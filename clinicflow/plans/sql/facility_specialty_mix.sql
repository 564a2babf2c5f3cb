WITH cur AS (SELECT * FROM appointment QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY recorded_at DESC) = 1),
c AS (
  SELECT c.facility_id, ds.specialty_id, count(*) AS n
  FROM cur c JOIN doctor_specialty ds ON ds.doctor_specialty_id = c.doctor_specialty_id
  WHERE c.facility_id IS NOT NULL AND ds.specialty_id IS NOT NULL GROUP BY 1, 2
), t AS (SELECT *, sum(n) OVER (PARTITION BY facility_id) AS tot FROM c)
SELECT facility_id, specialty_id, n::BIGINT AS appointments,
  CASE WHEN tot <> 0 THEN (sign(n) * sign(tot) * ((2 * abs(n::HUGEINT) * 10000 + abs(tot::HUGEINT)) // (2 * abs(tot::HUGEINT))))::DOUBLE / 100 END AS pct_of_facility
FROM t

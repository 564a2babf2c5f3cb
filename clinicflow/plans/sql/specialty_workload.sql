WITH m AS (
  SELECT s.specialty, count(DISTINCT ds.doctor_id) AS doctors
  FROM doctor_specialty ds JOIN specialty s ON s.specialty_id = ds.specialty_id
  GROUP BY s.specialty
), v AS (
  SELECT s.specialty, count(*) AS n, count(*) FILTER (WHERE a.status = 'Atendido') AS att
  FROM appointment a
  JOIN doctor_specialty ds ON a.doctor_specialty_id = ds.doctor_specialty_id
  JOIN specialty s ON s.specialty_id = ds.specialty_id
  GROUP BY s.specialty
)
SELECT v.specialty, v.n::BIGINT AS appointments, v.att::BIGINT AS attended, m.doctors::BIGINT AS doctors,
  CASE WHEN m.doctors <> 0 THEN (sign(v.n) * sign(m.doctors) * ((2 * abs(v.n::HUGEINT) * 100 + abs(m.doctors::HUGEINT)) // (2 * abs(m.doctors::HUGEINT))))::DOUBLE / 100 END AS appointments_per_doctor
FROM v JOIN m ON m.specialty = v.specialty
ORDER BY appointments_per_doctor DESC NULLS FIRST, specialty

WITH inactive AS (
  SELECT patient_id FROM appointment WHERE patient_id <> 99999999 GROUP BY 1
  HAVING max(recorded_at::TIMESTAMP) < (SELECT max(recorded_at::TIMESTAMP) FROM appointment) - INTERVAL 5 YEARS
)
SELECT * REPLACE (CASE WHEN patient_id IN (FROM inactive) THEN 99999999 ELSE patient_id END AS patient_id) FROM appointment

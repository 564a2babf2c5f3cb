WITH cur AS (SELECT *, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS w FROM appointment QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY recorded_at DESC) = 1),
n AS (SELECT patient_id, count(*) AS k FROM cur WHERE patient_id IS NOT NULL GROUP BY 1)
SELECT k::BIGINT AS appointments_per_patient, count(*)::BIGINT AS patients FROM n GROUP BY k

SELECT count(a.patient_id)::BIGINT AS insured_appointments
FROM appointment a JOIN patient p ON a.patient_id = p.patient_id
WHERE p.insured = true

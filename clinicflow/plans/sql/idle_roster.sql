WITH cur AS (SELECT * FROM appointment QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY recorded_at DESC) = 1)
SELECT * FROM doctor_specialty ds
WHERE NOT EXISTS (SELECT 1 FROM cur c WHERE c.doctor_specialty_id = ds.doctor_specialty_id)

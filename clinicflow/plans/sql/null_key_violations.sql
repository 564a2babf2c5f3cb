SELECT 'appointment' AS "table", count(*)::BIGINT AS rows, count(*) FILTER (WHERE appointment_id IS NULL)::BIGINT AS null_keys FROM appointment
UNION ALL
SELECT 'prescription' AS "table", count(*)::BIGINT AS rows, count(*) FILTER (WHERE prescription_id IS NULL)::BIGINT AS null_keys FROM prescription
UNION ALL
SELECT 'prescription_line' AS "table", count(*)::BIGINT AS rows, count(*) FILTER (WHERE line_id IS NULL)::BIGINT AS null_keys FROM prescription_line
UNION ALL
SELECT 'payment' AS "table", count(*)::BIGINT AS rows, count(*) FILTER (WHERE payment_id IS NULL)::BIGINT AS null_keys FROM payment
UNION ALL
SELECT 'patient' AS "table", count(*)::BIGINT AS rows, count(*) FILTER (WHERE patient_id IS NULL)::BIGINT AS null_keys FROM patient
UNION ALL
SELECT 'calendar_day' AS "table", count(*)::BIGINT AS rows, count(*) FILTER (WHERE date_id IS NULL)::BIGINT AS null_keys FROM calendar_day
UNION ALL
SELECT 'specialty' AS "table", count(*)::BIGINT AS rows, count(*) FILTER (WHERE specialty_id IS NULL)::BIGINT AS null_keys FROM specialty
UNION ALL
SELECT 'doctor_specialty' AS "table", count(*)::BIGINT AS rows, count(*) FILTER (WHERE doctor_specialty_id IS NULL)::BIGINT AS null_keys FROM doctor_specialty
UNION ALL
SELECT 'facility' AS "table", count(*)::BIGINT AS rows, count(*) FILTER (WHERE facility_id IS NULL)::BIGINT AS null_keys FROM facility
UNION ALL
SELECT 'locality' AS "table", count(*)::BIGINT AS rows, count(*) FILTER (WHERE locality_id IS NULL)::BIGINT AS null_keys FROM locality
UNION ALL
SELECT 'medication' AS "table", count(*)::BIGINT AS rows, count(*) FILTER (WHERE medication_id IS NULL)::BIGINT AS null_keys FROM medication
UNION ALL
SELECT 'cancellation_reason' AS "table", count(*)::BIGINT AS rows, count(*) FILTER (WHERE reason_id IS NULL)::BIGINT AS null_keys FROM cancellation_reason

SELECT 'appointment' AS "table", count(*)::BIGINT AS rows, (SELECT count(*) FROM (SELECT DISTINCT appointment_id, patient_id, doctor_specialty_id, facility_id, scheduled_date_id, attended_date_id, requested_date_id, reason_id, prescription_id, status, scheduled_time, attended_time, recorded_at FROM appointment))::BIGINT AS distinct_rows, (count(*) - (SELECT count(*) FROM (SELECT DISTINCT appointment_id, patient_id, doctor_specialty_id, facility_id, scheduled_date_id, attended_date_id, requested_date_id, reason_id, prescription_id, status, scheduled_time, attended_time, recorded_at FROM appointment)))::BIGINT AS repeated_rows FROM appointment
UNION ALL
SELECT 'prescription' AS "table", count(*)::BIGINT AS rows, (SELECT count(*) FROM (SELECT DISTINCT prescription_id, prescribed_date_id FROM prescription))::BIGINT AS distinct_rows, (count(*) - (SELECT count(*) FROM (SELECT DISTINCT prescription_id, prescribed_date_id FROM prescription)))::BIGINT AS repeated_rows FROM prescription
UNION ALL
SELECT 'prescription_line' AS "table", count(*)::BIGINT AS rows, (SELECT count(*) FROM (SELECT DISTINCT line_id, prescription_id, medication_id, price FROM prescription_line))::BIGINT AS distinct_rows, (count(*) - (SELECT count(*) FROM (SELECT DISTINCT line_id, prescription_id, medication_id, price FROM prescription_line)))::BIGINT AS repeated_rows FROM prescription_line
UNION ALL
SELECT 'payment' AS "table", count(*)::BIGINT AS rows, (SELECT count(*) FROM (SELECT DISTINCT payment_id, prescription_id, paid_date_id, amount FROM payment))::BIGINT AS distinct_rows, (count(*) - (SELECT count(*) FROM (SELECT DISTINCT payment_id, prescription_id, paid_date_id, amount FROM payment)))::BIGINT AS repeated_rows FROM payment
UNION ALL
SELECT 'patient' AS "table", count(*)::BIGINT AS rows, (SELECT count(*) FROM (SELECT DISTINCT patient_id, locality_id, first_name, last_name, birth_date_id, insured FROM patient))::BIGINT AS distinct_rows, (count(*) - (SELECT count(*) FROM (SELECT DISTINCT patient_id, locality_id, first_name, last_name, birth_date_id, insured FROM patient)))::BIGINT AS repeated_rows FROM patient
UNION ALL
SELECT 'calendar_day' AS "table", count(*)::BIGINT AS rows, (SELECT count(*) FROM (SELECT DISTINCT date_id, day, month, year FROM calendar_day))::BIGINT AS distinct_rows, (count(*) - (SELECT count(*) FROM (SELECT DISTINCT date_id, day, month, year FROM calendar_day)))::BIGINT AS repeated_rows FROM calendar_day
UNION ALL
SELECT 'specialty' AS "table", count(*)::BIGINT AS rows, (SELECT count(*) FROM (SELECT DISTINCT specialty_id, specialty FROM specialty))::BIGINT AS distinct_rows, (count(*) - (SELECT count(*) FROM (SELECT DISTINCT specialty_id, specialty FROM specialty)))::BIGINT AS repeated_rows FROM specialty
UNION ALL
SELECT 'doctor_specialty' AS "table", count(*)::BIGINT AS rows, (SELECT count(*) FROM (SELECT DISTINCT doctor_specialty_id, doctor_id, specialty_id FROM doctor_specialty))::BIGINT AS distinct_rows, (count(*) - (SELECT count(*) FROM (SELECT DISTINCT doctor_specialty_id, doctor_id, specialty_id FROM doctor_specialty)))::BIGINT AS repeated_rows FROM doctor_specialty
UNION ALL
SELECT 'facility' AS "table", count(*)::BIGINT AS rows, (SELECT count(*) FROM (SELECT DISTINCT facility_id, locality_id, facility FROM facility))::BIGINT AS distinct_rows, (count(*) - (SELECT count(*) FROM (SELECT DISTINCT facility_id, locality_id, facility FROM facility)))::BIGINT AS repeated_rows FROM facility
UNION ALL
SELECT 'locality' AS "table", count(*)::BIGINT AS rows, (SELECT count(*) FROM (SELECT DISTINCT locality_id, locality, postal_code FROM locality))::BIGINT AS distinct_rows, (count(*) - (SELECT count(*) FROM (SELECT DISTINCT locality_id, locality, postal_code FROM locality)))::BIGINT AS repeated_rows FROM locality
UNION ALL
SELECT 'medication' AS "table", count(*)::BIGINT AS rows, (SELECT count(*) FROM (SELECT DISTINCT medication_id, medication, current_price FROM medication))::BIGINT AS distinct_rows, (count(*) - (SELECT count(*) FROM (SELECT DISTINCT medication_id, medication, current_price FROM medication)))::BIGINT AS repeated_rows FROM medication
UNION ALL
SELECT 'cancellation_reason' AS "table", count(*)::BIGINT AS rows, (SELECT count(*) FROM (SELECT DISTINCT reason_id, reason FROM cancellation_reason))::BIGINT AS distinct_rows, (count(*) - (SELECT count(*) FROM (SELECT DISTINCT reason_id, reason FROM cancellation_reason)))::BIGINT AS repeated_rows FROM cancellation_reason

SELECT 'appointment' AS child_table, 'patient_id' AS child_column, c.patient_id::BIGINT AS missing_value, count(*)::BIGINT AS rows, 'error' AS severity
FROM appointment c WHERE c.patient_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM patient p WHERE p.patient_id = c.patient_id) GROUP BY c.patient_id
UNION ALL
SELECT 'appointment' AS child_table, 'doctor_specialty_id' AS child_column, c.doctor_specialty_id::BIGINT AS missing_value, count(*)::BIGINT AS rows, 'error' AS severity
FROM appointment c WHERE c.doctor_specialty_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM doctor_specialty p WHERE p.doctor_specialty_id = c.doctor_specialty_id) GROUP BY c.doctor_specialty_id
UNION ALL
SELECT 'appointment' AS child_table, 'facility_id' AS child_column, c.facility_id::BIGINT AS missing_value, count(*)::BIGINT AS rows, 'error' AS severity
FROM appointment c WHERE c.facility_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM facility p WHERE p.facility_id = c.facility_id) GROUP BY c.facility_id
UNION ALL
SELECT 'appointment' AS child_table, 'reason_id' AS child_column, c.reason_id::BIGINT AS missing_value, count(*)::BIGINT AS rows, 'error' AS severity
FROM appointment c WHERE c.reason_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cancellation_reason p WHERE p.reason_id = c.reason_id) GROUP BY c.reason_id
UNION ALL
SELECT 'appointment' AS child_table, 'prescription_id' AS child_column, c.prescription_id::BIGINT AS missing_value, count(*)::BIGINT AS rows, 'error' AS severity
FROM appointment c WHERE c.prescription_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM prescription p WHERE p.prescription_id = c.prescription_id) GROUP BY c.prescription_id
UNION ALL
SELECT 'prescription_line' AS child_table, 'prescription_id' AS child_column, c.prescription_id::BIGINT AS missing_value, count(*)::BIGINT AS rows, 'error' AS severity
FROM prescription_line c WHERE c.prescription_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM prescription p WHERE p.prescription_id = c.prescription_id) GROUP BY c.prescription_id
UNION ALL
SELECT 'payment' AS child_table, 'prescription_id' AS child_column, c.prescription_id::BIGINT AS missing_value, count(*)::BIGINT AS rows, 'error' AS severity
FROM payment c WHERE c.prescription_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM prescription p WHERE p.prescription_id = c.prescription_id) GROUP BY c.prescription_id
UNION ALL
SELECT 'appointment' AS child_table, 'requested_date_id' AS child_column, c.requested_date_id::BIGINT AS missing_value, count(*)::BIGINT AS rows, 'error' AS severity
FROM appointment c WHERE c.requested_date_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM calendar_day p WHERE p.date_id = c.requested_date_id) GROUP BY c.requested_date_id
UNION ALL
SELECT 'prescription' AS child_table, 'prescribed_date_id' AS child_column, c.prescribed_date_id::BIGINT AS missing_value, count(*)::BIGINT AS rows, 'error' AS severity
FROM prescription c WHERE c.prescribed_date_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM calendar_day p WHERE p.date_id = c.prescribed_date_id) GROUP BY c.prescribed_date_id
UNION ALL
SELECT 'payment' AS child_table, 'paid_date_id' AS child_column, c.paid_date_id::BIGINT AS missing_value, count(*)::BIGINT AS rows, 'error' AS severity
FROM payment c WHERE c.paid_date_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM calendar_day p WHERE p.date_id = c.paid_date_id) GROUP BY c.paid_date_id
UNION ALL
SELECT 'patient' AS child_table, 'birth_date_id' AS child_column, c.birth_date_id::BIGINT AS missing_value, count(*)::BIGINT AS rows, 'error' AS severity
FROM patient c WHERE c.birth_date_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM calendar_day p WHERE p.date_id = c.birth_date_id) GROUP BY c.birth_date_id
UNION ALL
SELECT 'prescription_line' AS child_table, 'medication_id' AS child_column, c.medication_id::BIGINT AS missing_value, count(*)::BIGINT AS rows, 'error' AS severity
FROM prescription_line c WHERE c.medication_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM medication p WHERE p.medication_id = c.medication_id) GROUP BY c.medication_id
UNION ALL
SELECT 'doctor_specialty' AS child_table, 'specialty_id' AS child_column, c.specialty_id::BIGINT AS missing_value, count(*)::BIGINT AS rows, 'error' AS severity
FROM doctor_specialty c WHERE c.specialty_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM specialty p WHERE p.specialty_id = c.specialty_id) GROUP BY c.specialty_id
UNION ALL
SELECT 'patient' AS child_table, 'locality_id' AS child_column, c.locality_id::BIGINT AS missing_value, count(*)::BIGINT AS rows, 'error' AS severity
FROM patient c WHERE c.locality_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM locality p WHERE p.locality_id = c.locality_id) GROUP BY c.locality_id
UNION ALL
SELECT 'facility' AS child_table, 'locality_id' AS child_column, c.locality_id::BIGINT AS missing_value, count(*)::BIGINT AS rows, 'error' AS severity
FROM facility c WHERE c.locality_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM locality p WHERE p.locality_id = c.locality_id) GROUP BY c.locality_id
UNION ALL
SELECT 'appointment' AS child_table, 'scheduled_date_id' AS child_column, c.scheduled_date_id::BIGINT AS missing_value, count(*)::BIGINT AS rows, 'warning' AS severity
FROM appointment c WHERE c.scheduled_date_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM calendar_day p WHERE p.date_id = c.scheduled_date_id) GROUP BY c.scheduled_date_id
UNION ALL
SELECT 'appointment' AS child_table, 'attended_date_id' AS child_column, c.attended_date_id::BIGINT AS missing_value, count(*)::BIGINT AS rows, 'warning' AS severity
FROM appointment c WHERE c.attended_date_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM calendar_day p WHERE p.date_id = c.attended_date_id) GROUP BY c.attended_date_id

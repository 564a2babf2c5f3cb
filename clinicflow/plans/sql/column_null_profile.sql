SELECT 'appointment' AS "table", 'appointment_id' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE appointment_id IS NULL)::BIGINT AS nulls, CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE appointment_id IS NULL))::DOUBLE / count(*) END AS null_share FROM appointment
UNION ALL
SELECT 'appointment' AS "table", 'patient_id' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE patient_id IS NULL)::BIGINT AS nulls, CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE patient_id IS NULL))::DOUBLE / count(*) END AS null_share FROM appointment
UNION ALL
SELECT 'appointment' AS "table", 'doctor_specialty_id' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE doctor_specialty_id IS NULL)::BIGINT AS nulls, CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE doctor_specialty_id IS NULL))::DOUBLE / count(*) END AS null_share FROM appointment
UNION ALL
SELECT 'appointment' AS "table", 'facility_id' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE facility_id IS NULL)::BIGINT AS nulls, CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE facility_id IS NULL))::DOUBLE / count(*) END AS null_share FROM appointment
UNION ALL
SELECT 'appointment' AS "table", 'scheduled_date_id' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE scheduled_date_id IS NULL)::BIGINT AS nulls, CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE scheduled_date_id IS NULL))::DOUBLE / count(*) END AS null_share FROM appointment
UNION ALL
SELECT 'appointment' AS "table", 'attended_date_id' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE attended_date_id IS NULL)::BIGINT AS nulls, CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE attended_date_id IS NULL))::DOUBLE / count(*) END AS null_share FROM appointment
UNION ALL
SELECT 'appointment' AS "table", 'requested_date_id' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE requested_date_id IS NULL)::BIGINT AS nulls, CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE requested_date_id IS NULL))::DOUBLE / count(*) END AS null_share FROM appointment
UNION ALL
SELECT 'appointment' AS "table", 'reason_id' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE reason_id IS NULL)::BIGINT AS nulls, CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE reason_id IS NULL))::DOUBLE / count(*) END AS null_share FROM appointment
UNION ALL
SELECT 'appointment' AS "table", 'prescription_id' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE prescription_id IS NULL)::BIGINT AS nulls, CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE prescription_id IS NULL))::DOUBLE / count(*) END AS null_share FROM appointment
UNION ALL
SELECT 'appointment' AS "table", 'status' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE status IS NULL)::BIGINT AS nulls, CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE status IS NULL))::DOUBLE / count(*) END AS null_share FROM appointment
UNION ALL
SELECT 'appointment' AS "table", 'scheduled_time' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE scheduled_time IS NULL)::BIGINT AS nulls, CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE scheduled_time IS NULL))::DOUBLE / count(*) END AS null_share FROM appointment
UNION ALL
SELECT 'appointment' AS "table", 'attended_time' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE attended_time IS NULL)::BIGINT AS nulls, CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE attended_time IS NULL))::DOUBLE / count(*) END AS null_share FROM appointment
UNION ALL
SELECT 'appointment' AS "table", 'recorded_at' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE recorded_at IS NULL)::BIGINT AS nulls, CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE recorded_at IS NULL))::DOUBLE / count(*) END AS null_share FROM appointment
UNION ALL
SELECT 'prescription' AS "table", 'prescription_id' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE prescription_id IS NULL)::BIGINT AS nulls, CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE prescription_id IS NULL))::DOUBLE / count(*) END AS null_share FROM prescription
UNION ALL
SELECT 'prescription' AS "table", 'prescribed_date_id' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE prescribed_date_id IS NULL)::BIGINT AS nulls, CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE prescribed_date_id IS NULL))::DOUBLE / count(*) END AS null_share FROM prescription
UNION ALL
SELECT 'prescription_line' AS "table", 'line_id' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE line_id IS NULL)::BIGINT AS nulls, CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE line_id IS NULL))::DOUBLE / count(*) END AS null_share FROM prescription_line
UNION ALL
SELECT 'prescription_line' AS "table", 'prescription_id' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE prescription_id IS NULL)::BIGINT AS nulls, CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE prescription_id IS NULL))::DOUBLE / count(*) END AS null_share FROM prescription_line
UNION ALL
SELECT 'prescription_line' AS "table", 'medication_id' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE medication_id IS NULL)::BIGINT AS nulls, CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE medication_id IS NULL))::DOUBLE / count(*) END AS null_share FROM prescription_line
UNION ALL
SELECT 'prescription_line' AS "table", 'price' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE price IS NULL)::BIGINT AS nulls, CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE price IS NULL))::DOUBLE / count(*) END AS null_share FROM prescription_line
UNION ALL
SELECT 'payment' AS "table", 'payment_id' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE payment_id IS NULL)::BIGINT AS nulls, CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE payment_id IS NULL))::DOUBLE / count(*) END AS null_share FROM payment
UNION ALL
SELECT 'payment' AS "table", 'prescription_id' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE prescription_id IS NULL)::BIGINT AS nulls, CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE prescription_id IS NULL))::DOUBLE / count(*) END AS null_share FROM payment
UNION ALL
SELECT 'payment' AS "table", 'paid_date_id' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE paid_date_id IS NULL)::BIGINT AS nulls, CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE paid_date_id IS NULL))::DOUBLE / count(*) END AS null_share FROM payment
UNION ALL
SELECT 'payment' AS "table", 'amount' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE amount IS NULL)::BIGINT AS nulls, CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE amount IS NULL))::DOUBLE / count(*) END AS null_share FROM payment
UNION ALL
SELECT 'patient' AS "table", 'patient_id' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE patient_id IS NULL)::BIGINT AS nulls, CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE patient_id IS NULL))::DOUBLE / count(*) END AS null_share FROM patient
UNION ALL
SELECT 'patient' AS "table", 'locality_id' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE locality_id IS NULL)::BIGINT AS nulls, CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE locality_id IS NULL))::DOUBLE / count(*) END AS null_share FROM patient
UNION ALL
SELECT 'patient' AS "table", 'first_name' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE first_name IS NULL)::BIGINT AS nulls, CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE first_name IS NULL))::DOUBLE / count(*) END AS null_share FROM patient
UNION ALL
SELECT 'patient' AS "table", 'last_name' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE last_name IS NULL)::BIGINT AS nulls, CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE last_name IS NULL))::DOUBLE / count(*) END AS null_share FROM patient
UNION ALL
SELECT 'patient' AS "table", 'birth_date_id' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE birth_date_id IS NULL)::BIGINT AS nulls, CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE birth_date_id IS NULL))::DOUBLE / count(*) END AS null_share FROM patient
UNION ALL
SELECT 'patient' AS "table", 'insured' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE insured IS NULL)::BIGINT AS nulls, CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE insured IS NULL))::DOUBLE / count(*) END AS null_share FROM patient
UNION ALL
SELECT 'calendar_day' AS "table", 'date_id' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE date_id IS NULL)::BIGINT AS nulls, CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE date_id IS NULL))::DOUBLE / count(*) END AS null_share FROM calendar_day
UNION ALL
SELECT 'calendar_day' AS "table", 'day' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE day IS NULL)::BIGINT AS nulls, CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE day IS NULL))::DOUBLE / count(*) END AS null_share FROM calendar_day
UNION ALL
SELECT 'calendar_day' AS "table", 'month' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE month IS NULL)::BIGINT AS nulls, CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE month IS NULL))::DOUBLE / count(*) END AS null_share FROM calendar_day
UNION ALL
SELECT 'calendar_day' AS "table", 'year' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE year IS NULL)::BIGINT AS nulls, CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE year IS NULL))::DOUBLE / count(*) END AS null_share FROM calendar_day
UNION ALL
SELECT 'specialty' AS "table", 'specialty_id' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE specialty_id IS NULL)::BIGINT AS nulls, CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE specialty_id IS NULL))::DOUBLE / count(*) END AS null_share FROM specialty
UNION ALL
SELECT 'specialty' AS "table", 'specialty' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE specialty IS NULL)::BIGINT AS nulls, CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE specialty IS NULL))::DOUBLE / count(*) END AS null_share FROM specialty
UNION ALL
SELECT 'doctor_specialty' AS "table", 'doctor_specialty_id' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE doctor_specialty_id IS NULL)::BIGINT AS nulls, CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE doctor_specialty_id IS NULL))::DOUBLE / count(*) END AS null_share FROM doctor_specialty
UNION ALL
SELECT 'doctor_specialty' AS "table", 'doctor_id' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE doctor_id IS NULL)::BIGINT AS nulls, CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE doctor_id IS NULL))::DOUBLE / count(*) END AS null_share FROM doctor_specialty
UNION ALL
SELECT 'doctor_specialty' AS "table", 'specialty_id' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE specialty_id IS NULL)::BIGINT AS nulls, CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE specialty_id IS NULL))::DOUBLE / count(*) END AS null_share FROM doctor_specialty
UNION ALL
SELECT 'facility' AS "table", 'facility_id' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE facility_id IS NULL)::BIGINT AS nulls, CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE facility_id IS NULL))::DOUBLE / count(*) END AS null_share FROM facility
UNION ALL
SELECT 'facility' AS "table", 'locality_id' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE locality_id IS NULL)::BIGINT AS nulls, CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE locality_id IS NULL))::DOUBLE / count(*) END AS null_share FROM facility
UNION ALL
SELECT 'facility' AS "table", 'facility' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE facility IS NULL)::BIGINT AS nulls, CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE facility IS NULL))::DOUBLE / count(*) END AS null_share FROM facility
UNION ALL
SELECT 'locality' AS "table", 'locality_id' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE locality_id IS NULL)::BIGINT AS nulls, CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE locality_id IS NULL))::DOUBLE / count(*) END AS null_share FROM locality
UNION ALL
SELECT 'locality' AS "table", 'locality' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE locality IS NULL)::BIGINT AS nulls, CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE locality IS NULL))::DOUBLE / count(*) END AS null_share FROM locality
UNION ALL
SELECT 'locality' AS "table", 'postal_code' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE postal_code IS NULL)::BIGINT AS nulls, CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE postal_code IS NULL))::DOUBLE / count(*) END AS null_share FROM locality
UNION ALL
SELECT 'medication' AS "table", 'medication_id' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE medication_id IS NULL)::BIGINT AS nulls, CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE medication_id IS NULL))::DOUBLE / count(*) END AS null_share FROM medication
UNION ALL
SELECT 'medication' AS "table", 'medication' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE medication IS NULL)::BIGINT AS nulls, CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE medication IS NULL))::DOUBLE / count(*) END AS null_share FROM medication
UNION ALL
SELECT 'medication' AS "table", 'current_price' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE current_price IS NULL)::BIGINT AS nulls, CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE current_price IS NULL))::DOUBLE / count(*) END AS null_share FROM medication
UNION ALL
SELECT 'cancellation_reason' AS "table", 'reason_id' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE reason_id IS NULL)::BIGINT AS nulls, CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE reason_id IS NULL))::DOUBLE / count(*) END AS null_share FROM cancellation_reason
UNION ALL
SELECT 'cancellation_reason' AS "table", 'reason' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE reason IS NULL)::BIGINT AS nulls, CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE reason IS NULL))::DOUBLE / count(*) END AS null_share FROM cancellation_reason

WITH locality_bad AS (SELECT * FROM locality WHERE false),
locality_d AS (SELECT DISTINCT * FROM locality),
locality_c AS (SELECT locality_id FROM locality_d GROUP BY locality_id HAVING count(*) > 1),
locality_r AS (SELECT * FROM locality_d WHERE locality_id NOT IN (SELECT locality_id FROM locality_c)),
locality_k AS (SELECT * FROM locality_r),
calendar_day_bad AS (SELECT * FROM calendar_day WHERE false),
calendar_day_d AS (SELECT DISTINCT * FROM calendar_day),
calendar_day_c AS (SELECT date_id FROM calendar_day_d GROUP BY date_id HAVING count(*) > 1),
calendar_day_r AS (SELECT * FROM calendar_day_d WHERE date_id NOT IN (SELECT date_id FROM calendar_day_c)),
calendar_day_k AS (SELECT * FROM calendar_day_r),
specialty_bad AS (SELECT * FROM specialty WHERE false),
specialty_d AS (SELECT DISTINCT * FROM specialty),
specialty_c AS (SELECT specialty_id FROM specialty_d GROUP BY specialty_id HAVING count(*) > 1),
specialty_r AS (SELECT * FROM specialty_d WHERE specialty_id NOT IN (SELECT specialty_id FROM specialty_c)),
specialty_k AS (SELECT * FROM specialty_r),
cancellation_reason_bad AS (SELECT * FROM cancellation_reason WHERE false),
cancellation_reason_d AS (SELECT DISTINCT * FROM cancellation_reason),
cancellation_reason_c AS (SELECT reason_id FROM cancellation_reason_d GROUP BY reason_id HAVING count(*) > 1),
cancellation_reason_r AS (SELECT * FROM cancellation_reason_d WHERE reason_id NOT IN (SELECT reason_id FROM cancellation_reason_c)),
cancellation_reason_k AS (SELECT * FROM cancellation_reason_r),
medication_bad AS (SELECT * FROM medication WHERE false),
medication_d AS (SELECT DISTINCT * FROM medication),
medication_c AS (SELECT medication_id FROM medication_d GROUP BY medication_id HAVING count(*) > 1),
medication_r AS (SELECT * FROM medication_d WHERE medication_id NOT IN (SELECT medication_id FROM medication_c)),
medication_k AS (SELECT * FROM medication_r),
facility_bad AS (SELECT * FROM facility WHERE false),
facility_d AS (SELECT DISTINCT * FROM facility),
facility_c AS (SELECT facility_id FROM facility_d GROUP BY facility_id HAVING count(*) > 1),
facility_r AS (SELECT * FROM facility_d WHERE facility_id NOT IN (SELECT facility_id FROM facility_c)),
facility_k AS (SELECT * FROM facility_r WHERE (locality_id IS NULL OR locality_id IN (SELECT locality_id FROM locality_k))),
doctor_specialty_bad AS (SELECT * FROM doctor_specialty WHERE false),
doctor_specialty_d AS (SELECT DISTINCT * FROM doctor_specialty),
doctor_specialty_c AS (SELECT doctor_specialty_id FROM doctor_specialty_d GROUP BY doctor_specialty_id HAVING count(*) > 1),
doctor_specialty_r AS (SELECT * FROM doctor_specialty_d WHERE doctor_specialty_id NOT IN (SELECT doctor_specialty_id FROM doctor_specialty_c)),
doctor_specialty_k AS (SELECT * FROM doctor_specialty_r WHERE (specialty_id IS NULL OR specialty_id IN (SELECT specialty_id FROM specialty_k))),
patient_bad AS (SELECT * FROM patient WHERE false),
patient_d AS (SELECT DISTINCT * FROM patient),
patient_c AS (SELECT patient_id FROM patient_d GROUP BY patient_id HAVING count(*) > 1),
patient_r AS (SELECT * FROM patient_d WHERE patient_id NOT IN (SELECT patient_id FROM patient_c)),
patient_k AS (SELECT * FROM patient_r WHERE (birth_date_id IS NULL OR birth_date_id IN (SELECT date_id FROM calendar_day_k)) AND (locality_id IS NULL OR locality_id IN (SELECT locality_id FROM locality_k))),
prescription_bad AS (SELECT * FROM prescription WHERE false),
prescription_d AS (SELECT DISTINCT * FROM prescription),
prescription_c AS (SELECT prescription_id FROM prescription_d GROUP BY prescription_id HAVING count(*) > 1),
prescription_r AS (SELECT * FROM prescription_d WHERE prescription_id NOT IN (SELECT prescription_id FROM prescription_c)),
prescription_k AS (SELECT * FROM prescription_r WHERE (prescribed_date_id IS NULL OR prescribed_date_id IN (SELECT date_id FROM calendar_day_k))),
prescription_line_bad AS (SELECT * FROM prescription_line WHERE false),
prescription_line_d AS (SELECT DISTINCT * FROM prescription_line),
prescription_line_c AS (SELECT line_id FROM prescription_line_d GROUP BY line_id HAVING count(*) > 1),
prescription_line_r AS (SELECT * FROM prescription_line_d WHERE line_id NOT IN (SELECT line_id FROM prescription_line_c)),
prescription_line_k AS (SELECT * FROM prescription_line_r WHERE (prescription_id IS NULL OR prescription_id IN (SELECT prescription_id FROM prescription_k)) AND (medication_id IS NULL OR medication_id IN (SELECT medication_id FROM medication_k))),
payment_bad AS (SELECT * FROM payment WHERE false),
payment_d AS (SELECT DISTINCT * FROM payment),
payment_c AS (SELECT payment_id FROM payment_d GROUP BY payment_id HAVING count(*) > 1),
payment_r AS (SELECT * FROM payment_d WHERE payment_id NOT IN (SELECT payment_id FROM payment_c)),
payment_k AS (SELECT * FROM payment_r WHERE (prescription_id IS NULL OR prescription_id IN (SELECT prescription_id FROM prescription_k)) AND (paid_date_id IS NULL OR paid_date_id IN (SELECT date_id FROM calendar_day_k))),
appointment_bad AS (SELECT * FROM appointment WHERE NOT ((scheduled_time IS NULL OR (regexp_matches(regexp_replace(scheduled_time, '^\s+|\s+$', '', 'g'), '^\d{2}:\d{2}:\d{2}(\.\d{1,6})?[+-]\d{2}(:\d{2})?$') AND try_cast(substr(regexp_replace(scheduled_time, '^\s+|\s+$', '', 'g'), 1, 2) AS INT) <= 23 AND try_cast(substr(regexp_replace(scheduled_time, '^\s+|\s+$', '', 'g'), 4, 2) AS INT) <= 59 AND try_cast(substr(regexp_replace(scheduled_time, '^\s+|\s+$', '', 'g'), 7, 2) AS INT) <= 59)) AND (attended_time IS NULL OR (regexp_matches(regexp_replace(attended_time, '^\s+|\s+$', '', 'g'), '^\d{2}:\d{2}:\d{2}(\.\d{1,6})?[+-]\d{2}(:\d{2})?$') AND try_cast(substr(regexp_replace(attended_time, '^\s+|\s+$', '', 'g'), 1, 2) AS INT) <= 23 AND try_cast(substr(regexp_replace(attended_time, '^\s+|\s+$', '', 'g'), 4, 2) AS INT) <= 59 AND try_cast(substr(regexp_replace(attended_time, '^\s+|\s+$', '', 'g'), 7, 2) AS INT) <= 59)))),
appointment_d AS (SELECT * FROM appointment WHERE (scheduled_time IS NULL OR (regexp_matches(regexp_replace(scheduled_time, '^\s+|\s+$', '', 'g'), '^\d{2}:\d{2}:\d{2}(\.\d{1,6})?[+-]\d{2}(:\d{2})?$') AND try_cast(substr(regexp_replace(scheduled_time, '^\s+|\s+$', '', 'g'), 1, 2) AS INT) <= 23 AND try_cast(substr(regexp_replace(scheduled_time, '^\s+|\s+$', '', 'g'), 4, 2) AS INT) <= 59 AND try_cast(substr(regexp_replace(scheduled_time, '^\s+|\s+$', '', 'g'), 7, 2) AS INT) <= 59)) AND (attended_time IS NULL OR (regexp_matches(regexp_replace(attended_time, '^\s+|\s+$', '', 'g'), '^\d{2}:\d{2}:\d{2}(\.\d{1,6})?[+-]\d{2}(:\d{2})?$') AND try_cast(substr(regexp_replace(attended_time, '^\s+|\s+$', '', 'g'), 1, 2) AS INT) <= 23 AND try_cast(substr(regexp_replace(attended_time, '^\s+|\s+$', '', 'g'), 4, 2) AS INT) <= 59 AND try_cast(substr(regexp_replace(attended_time, '^\s+|\s+$', '', 'g'), 7, 2) AS INT) <= 59)) QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY recorded_at DESC) = 1),
appointment_c AS (SELECT appointment_id FROM appointment_d GROUP BY appointment_id HAVING count(*) > 1),
appointment_r AS (SELECT * FROM appointment_d WHERE appointment_id NOT IN (SELECT appointment_id FROM appointment_c)),
appointment_k AS (SELECT * FROM appointment_r WHERE (patient_id IS NULL OR patient_id IN (SELECT patient_id FROM patient_k)) AND (doctor_specialty_id IS NULL OR doctor_specialty_id IN (SELECT doctor_specialty_id FROM doctor_specialty_k)) AND (facility_id IS NULL OR facility_id IN (SELECT facility_id FROM facility_k)) AND (reason_id IS NULL OR reason_id IN (SELECT reason_id FROM cancellation_reason_k)) AND (prescription_id IS NULL OR prescription_id IN (SELECT prescription_id FROM prescription_k)) AND (requested_date_id IS NULL OR requested_date_id IN (SELECT date_id FROM calendar_day_k)))
SELECT 'locality' AS "table", (SELECT count(*) FROM locality)::BIGINT AS rows_read, (SELECT count(*) FROM locality_k)::BIGINT AS rows_written, ((SELECT count(*) FROM locality) - (SELECT count(*) FROM locality_k) - (SELECT count(*) FROM locality_bad) - (SELECT count(*) FROM locality_d WHERE locality_id IN (SELECT locality_id FROM locality_c)) - ((SELECT count(*) FROM locality_r) - (SELECT count(*) FROM locality_k)))::BIGINT AS rows_collapsed, ((SELECT count(*) FROM locality_bad) + (SELECT count(*) FROM locality_d WHERE locality_id IN (SELECT locality_id FROM locality_c)) + (SELECT count(*) FROM locality_r) - (SELECT count(*) FROM locality_k))::BIGINT AS rows_quarantined
UNION ALL
SELECT 'calendar_day' AS "table", (SELECT count(*) FROM calendar_day)::BIGINT AS rows_read, (SELECT count(*) FROM calendar_day_k)::BIGINT AS rows_written, ((SELECT count(*) FROM calendar_day) - (SELECT count(*) FROM calendar_day_k) - (SELECT count(*) FROM calendar_day_bad) - (SELECT count(*) FROM calendar_day_d WHERE date_id IN (SELECT date_id FROM calendar_day_c)) - ((SELECT count(*) FROM calendar_day_r) - (SELECT count(*) FROM calendar_day_k)))::BIGINT AS rows_collapsed, ((SELECT count(*) FROM calendar_day_bad) + (SELECT count(*) FROM calendar_day_d WHERE date_id IN (SELECT date_id FROM calendar_day_c)) + (SELECT count(*) FROM calendar_day_r) - (SELECT count(*) FROM calendar_day_k))::BIGINT AS rows_quarantined
UNION ALL
SELECT 'specialty' AS "table", (SELECT count(*) FROM specialty)::BIGINT AS rows_read, (SELECT count(*) FROM specialty_k)::BIGINT AS rows_written, ((SELECT count(*) FROM specialty) - (SELECT count(*) FROM specialty_k) - (SELECT count(*) FROM specialty_bad) - (SELECT count(*) FROM specialty_d WHERE specialty_id IN (SELECT specialty_id FROM specialty_c)) - ((SELECT count(*) FROM specialty_r) - (SELECT count(*) FROM specialty_k)))::BIGINT AS rows_collapsed, ((SELECT count(*) FROM specialty_bad) + (SELECT count(*) FROM specialty_d WHERE specialty_id IN (SELECT specialty_id FROM specialty_c)) + (SELECT count(*) FROM specialty_r) - (SELECT count(*) FROM specialty_k))::BIGINT AS rows_quarantined
UNION ALL
SELECT 'cancellation_reason' AS "table", (SELECT count(*) FROM cancellation_reason)::BIGINT AS rows_read, (SELECT count(*) FROM cancellation_reason_k)::BIGINT AS rows_written, ((SELECT count(*) FROM cancellation_reason) - (SELECT count(*) FROM cancellation_reason_k) - (SELECT count(*) FROM cancellation_reason_bad) - (SELECT count(*) FROM cancellation_reason_d WHERE reason_id IN (SELECT reason_id FROM cancellation_reason_c)) - ((SELECT count(*) FROM cancellation_reason_r) - (SELECT count(*) FROM cancellation_reason_k)))::BIGINT AS rows_collapsed, ((SELECT count(*) FROM cancellation_reason_bad) + (SELECT count(*) FROM cancellation_reason_d WHERE reason_id IN (SELECT reason_id FROM cancellation_reason_c)) + (SELECT count(*) FROM cancellation_reason_r) - (SELECT count(*) FROM cancellation_reason_k))::BIGINT AS rows_quarantined
UNION ALL
SELECT 'medication' AS "table", (SELECT count(*) FROM medication)::BIGINT AS rows_read, (SELECT count(*) FROM medication_k)::BIGINT AS rows_written, ((SELECT count(*) FROM medication) - (SELECT count(*) FROM medication_k) - (SELECT count(*) FROM medication_bad) - (SELECT count(*) FROM medication_d WHERE medication_id IN (SELECT medication_id FROM medication_c)) - ((SELECT count(*) FROM medication_r) - (SELECT count(*) FROM medication_k)))::BIGINT AS rows_collapsed, ((SELECT count(*) FROM medication_bad) + (SELECT count(*) FROM medication_d WHERE medication_id IN (SELECT medication_id FROM medication_c)) + (SELECT count(*) FROM medication_r) - (SELECT count(*) FROM medication_k))::BIGINT AS rows_quarantined
UNION ALL
SELECT 'facility' AS "table", (SELECT count(*) FROM facility)::BIGINT AS rows_read, (SELECT count(*) FROM facility_k)::BIGINT AS rows_written, ((SELECT count(*) FROM facility) - (SELECT count(*) FROM facility_k) - (SELECT count(*) FROM facility_bad) - (SELECT count(*) FROM facility_d WHERE facility_id IN (SELECT facility_id FROM facility_c)) - ((SELECT count(*) FROM facility_r) - (SELECT count(*) FROM facility_k)))::BIGINT AS rows_collapsed, ((SELECT count(*) FROM facility_bad) + (SELECT count(*) FROM facility_d WHERE facility_id IN (SELECT facility_id FROM facility_c)) + (SELECT count(*) FROM facility_r) - (SELECT count(*) FROM facility_k))::BIGINT AS rows_quarantined
UNION ALL
SELECT 'doctor_specialty' AS "table", (SELECT count(*) FROM doctor_specialty)::BIGINT AS rows_read, (SELECT count(*) FROM doctor_specialty_k)::BIGINT AS rows_written, ((SELECT count(*) FROM doctor_specialty) - (SELECT count(*) FROM doctor_specialty_k) - (SELECT count(*) FROM doctor_specialty_bad) - (SELECT count(*) FROM doctor_specialty_d WHERE doctor_specialty_id IN (SELECT doctor_specialty_id FROM doctor_specialty_c)) - ((SELECT count(*) FROM doctor_specialty_r) - (SELECT count(*) FROM doctor_specialty_k)))::BIGINT AS rows_collapsed, ((SELECT count(*) FROM doctor_specialty_bad) + (SELECT count(*) FROM doctor_specialty_d WHERE doctor_specialty_id IN (SELECT doctor_specialty_id FROM doctor_specialty_c)) + (SELECT count(*) FROM doctor_specialty_r) - (SELECT count(*) FROM doctor_specialty_k))::BIGINT AS rows_quarantined
UNION ALL
SELECT 'patient' AS "table", (SELECT count(*) FROM patient)::BIGINT AS rows_read, (SELECT count(*) FROM patient_k)::BIGINT AS rows_written, ((SELECT count(*) FROM patient) - (SELECT count(*) FROM patient_k) - (SELECT count(*) FROM patient_bad) - (SELECT count(*) FROM patient_d WHERE patient_id IN (SELECT patient_id FROM patient_c)) - ((SELECT count(*) FROM patient_r) - (SELECT count(*) FROM patient_k)))::BIGINT AS rows_collapsed, ((SELECT count(*) FROM patient_bad) + (SELECT count(*) FROM patient_d WHERE patient_id IN (SELECT patient_id FROM patient_c)) + (SELECT count(*) FROM patient_r) - (SELECT count(*) FROM patient_k))::BIGINT AS rows_quarantined
UNION ALL
SELECT 'prescription' AS "table", (SELECT count(*) FROM prescription)::BIGINT AS rows_read, (SELECT count(*) FROM prescription_k)::BIGINT AS rows_written, ((SELECT count(*) FROM prescription) - (SELECT count(*) FROM prescription_k) - (SELECT count(*) FROM prescription_bad) - (SELECT count(*) FROM prescription_d WHERE prescription_id IN (SELECT prescription_id FROM prescription_c)) - ((SELECT count(*) FROM prescription_r) - (SELECT count(*) FROM prescription_k)))::BIGINT AS rows_collapsed, ((SELECT count(*) FROM prescription_bad) + (SELECT count(*) FROM prescription_d WHERE prescription_id IN (SELECT prescription_id FROM prescription_c)) + (SELECT count(*) FROM prescription_r) - (SELECT count(*) FROM prescription_k))::BIGINT AS rows_quarantined
UNION ALL
SELECT 'prescription_line' AS "table", (SELECT count(*) FROM prescription_line)::BIGINT AS rows_read, (SELECT count(*) FROM prescription_line_k)::BIGINT AS rows_written, ((SELECT count(*) FROM prescription_line) - (SELECT count(*) FROM prescription_line_k) - (SELECT count(*) FROM prescription_line_bad) - (SELECT count(*) FROM prescription_line_d WHERE line_id IN (SELECT line_id FROM prescription_line_c)) - ((SELECT count(*) FROM prescription_line_r) - (SELECT count(*) FROM prescription_line_k)))::BIGINT AS rows_collapsed, ((SELECT count(*) FROM prescription_line_bad) + (SELECT count(*) FROM prescription_line_d WHERE line_id IN (SELECT line_id FROM prescription_line_c)) + (SELECT count(*) FROM prescription_line_r) - (SELECT count(*) FROM prescription_line_k))::BIGINT AS rows_quarantined
UNION ALL
SELECT 'payment' AS "table", (SELECT count(*) FROM payment)::BIGINT AS rows_read, (SELECT count(*) FROM payment_k)::BIGINT AS rows_written, ((SELECT count(*) FROM payment) - (SELECT count(*) FROM payment_k) - (SELECT count(*) FROM payment_bad) - (SELECT count(*) FROM payment_d WHERE payment_id IN (SELECT payment_id FROM payment_c)) - ((SELECT count(*) FROM payment_r) - (SELECT count(*) FROM payment_k)))::BIGINT AS rows_collapsed, ((SELECT count(*) FROM payment_bad) + (SELECT count(*) FROM payment_d WHERE payment_id IN (SELECT payment_id FROM payment_c)) + (SELECT count(*) FROM payment_r) - (SELECT count(*) FROM payment_k))::BIGINT AS rows_quarantined
UNION ALL
SELECT 'appointment' AS "table", (SELECT count(*) FROM appointment)::BIGINT AS rows_read, (SELECT count(*) FROM appointment_k)::BIGINT AS rows_written, ((SELECT count(*) FROM appointment) - (SELECT count(*) FROM appointment_k) - (SELECT count(*) FROM appointment_bad) - (SELECT count(*) FROM appointment_d WHERE appointment_id IN (SELECT appointment_id FROM appointment_c)) - ((SELECT count(*) FROM appointment_r) - (SELECT count(*) FROM appointment_k)))::BIGINT AS rows_collapsed, ((SELECT count(*) FROM appointment_bad) + (SELECT count(*) FROM appointment_d WHERE appointment_id IN (SELECT appointment_id FROM appointment_c)) + (SELECT count(*) FROM appointment_r) - (SELECT count(*) FROM appointment_k))::BIGINT AS rows_quarantined

SELECT 'appointment' AS "table", appointment_id::BIGINT AS key_value, sum(n)::BIGINT AS rows, count(*)::BIGINT AS versions
FROM (SELECT appointment_id, patient_id, doctor_specialty_id, facility_id, scheduled_date_id, attended_date_id, requested_date_id, reason_id, prescription_id, status, scheduled_time, attended_time, recorded_at, count(*) AS n FROM appointment WHERE appointment_id IS NOT NULL GROUP BY ALL) GROUP BY appointment_id HAVING sum(n) > 1
UNION ALL
SELECT 'prescription' AS "table", prescription_id::BIGINT AS key_value, sum(n)::BIGINT AS rows, count(*)::BIGINT AS versions
FROM (SELECT prescription_id, prescribed_date_id, count(*) AS n FROM prescription WHERE prescription_id IS NOT NULL GROUP BY ALL) GROUP BY prescription_id HAVING sum(n) > 1
UNION ALL
SELECT 'prescription_line' AS "table", line_id::BIGINT AS key_value, sum(n)::BIGINT AS rows, count(*)::BIGINT AS versions
FROM (SELECT line_id, prescription_id, medication_id, price, count(*) AS n FROM prescription_line WHERE line_id IS NOT NULL GROUP BY ALL) GROUP BY line_id HAVING sum(n) > 1
UNION ALL
SELECT 'payment' AS "table", payment_id::BIGINT AS key_value, sum(n)::BIGINT AS rows, count(*)::BIGINT AS versions
FROM (SELECT payment_id, prescription_id, paid_date_id, amount, count(*) AS n FROM payment WHERE payment_id IS NOT NULL GROUP BY ALL) GROUP BY payment_id HAVING sum(n) > 1
UNION ALL
SELECT 'patient' AS "table", patient_id::BIGINT AS key_value, sum(n)::BIGINT AS rows, count(*)::BIGINT AS versions
FROM (SELECT patient_id, locality_id, first_name, last_name, birth_date_id, insured, count(*) AS n FROM patient WHERE patient_id IS NOT NULL GROUP BY ALL) GROUP BY patient_id HAVING sum(n) > 1
UNION ALL
SELECT 'calendar_day' AS "table", date_id::BIGINT AS key_value, sum(n)::BIGINT AS rows, count(*)::BIGINT AS versions
FROM (SELECT date_id, day, month, year, count(*) AS n FROM calendar_day WHERE date_id IS NOT NULL GROUP BY ALL) GROUP BY date_id HAVING sum(n) > 1
UNION ALL
SELECT 'specialty' AS "table", specialty_id::BIGINT AS key_value, sum(n)::BIGINT AS rows, count(*)::BIGINT AS versions
FROM (SELECT specialty_id, specialty, count(*) AS n FROM specialty WHERE specialty_id IS NOT NULL GROUP BY ALL) GROUP BY specialty_id HAVING sum(n) > 1
UNION ALL
SELECT 'doctor_specialty' AS "table", doctor_specialty_id::BIGINT AS key_value, sum(n)::BIGINT AS rows, count(*)::BIGINT AS versions
FROM (SELECT doctor_specialty_id, doctor_id, specialty_id, count(*) AS n FROM doctor_specialty WHERE doctor_specialty_id IS NOT NULL GROUP BY ALL) GROUP BY doctor_specialty_id HAVING sum(n) > 1
UNION ALL
SELECT 'facility' AS "table", facility_id::BIGINT AS key_value, sum(n)::BIGINT AS rows, count(*)::BIGINT AS versions
FROM (SELECT facility_id, locality_id, facility, count(*) AS n FROM facility WHERE facility_id IS NOT NULL GROUP BY ALL) GROUP BY facility_id HAVING sum(n) > 1
UNION ALL
SELECT 'locality' AS "table", locality_id::BIGINT AS key_value, sum(n)::BIGINT AS rows, count(*)::BIGINT AS versions
FROM (SELECT locality_id, locality, postal_code, count(*) AS n FROM locality WHERE locality_id IS NOT NULL GROUP BY ALL) GROUP BY locality_id HAVING sum(n) > 1
UNION ALL
SELECT 'medication' AS "table", medication_id::BIGINT AS key_value, sum(n)::BIGINT AS rows, count(*)::BIGINT AS versions
FROM (SELECT medication_id, medication, current_price, count(*) AS n FROM medication WHERE medication_id IS NOT NULL GROUP BY ALL) GROUP BY medication_id HAVING sum(n) > 1
UNION ALL
SELECT 'cancellation_reason' AS "table", reason_id::BIGINT AS key_value, sum(n)::BIGINT AS rows, count(*)::BIGINT AS versions
FROM (SELECT reason_id, reason, count(*) AS n FROM cancellation_reason WHERE reason_id IS NOT NULL GROUP BY ALL) GROUP BY reason_id HAVING sum(n) > 1

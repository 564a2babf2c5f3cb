WITH cur AS (SELECT * FROM appointment QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY recorded_at DESC) = 1),
ins AS (SELECT patient_id, CASE WHEN min(insured::INT) = max(insured::INT) AND count(insured) = count(*) THEN min(insured::INT)::BOOLEAN END AS insured FROM patient GROUP BY 1)
SELECT c.appointment_id, c.patient_id, c.status,
  CASE WHEN c.status IS NULL THEN 'unknown'
    WHEN lower(regexp_replace(c.status, '^\s+|\s+$', '', 'g')) = 'atendido' THEN 'attended'
    WHEN lower(regexp_replace(c.status, '^\s+|\s+$', '', 'g')) = 'ausente' THEN 'no_show'
    WHEN lower(regexp_replace(c.status, '^\s+|\s+$', '', 'g')) = 'cancelado' THEN 'cancelled'
    WHEN lower(regexp_replace(c.status, '^\s+|\s+$', '', 'g')) = 'pendiente' THEN 'pending'
    WHEN lower(regexp_replace(c.status, '^\s+|\s+$', '', 'g')) = 'reprogramado' THEN 'rescheduled'
    ELSE 'other' END AS status_class,
  try(make_date(f.year, f.month, f.day)) AS scheduled_on, f.year::INTEGER AS scheduled_year, f.month::INTEGER AS scheduled_month,
  ds.specialty_id, s.specialty, ds.doctor_id, c.facility_id, fa.facility, r.reason, c.prescription_id, ins.insured
FROM cur c LEFT JOIN calendar_day f ON f.date_id = c.scheduled_date_id
LEFT JOIN doctor_specialty ds ON ds.doctor_specialty_id = c.doctor_specialty_id
LEFT JOIN specialty s ON s.specialty_id = ds.specialty_id
LEFT JOIN facility fa ON fa.facility_id = c.facility_id
LEFT JOIN cancellation_reason r ON r.reason_id = c.reason_id
LEFT JOIN ins ON ins.patient_id = c.patient_id

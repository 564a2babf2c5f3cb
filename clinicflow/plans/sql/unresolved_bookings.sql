WITH cur AS (SELECT * FROM appointment QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY recorded_at DESC) = 1),
ref AS (SELECT DATE '1970-01-01' + (epoch_us(max(recorded_at)) // 86400000000)::INTEGER AS d FROM appointment),
x AS (
  SELECT c.appointment_id, c.patient_id, c.facility_id, try(make_date(f.year, f.month, f.day)) AS scheduled_on, c.recorded_at
  FROM cur c JOIN calendar_day f ON f.date_id = c.scheduled_date_id
  WHERE c.status IS NULL OR lower(regexp_replace(c.status, '^\s+|\s+$', '', 'g')) = 'pendiente'
)
SELECT appointment_id, patient_id, facility_id, scheduled_on, recorded_at, (ref.d - scheduled_on)::INTEGER AS days_overdue
FROM x, ref WHERE scheduled_on IS NOT NULL AND ref.d - scheduled_on > 30
